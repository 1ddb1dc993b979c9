-- silver_observation_component: one row per component of an observation's component array.
WITH files AS (
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM bundle_files
    UNION ALL
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM directory_files
), loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_modified, raw_text) AS rn FROM files
    ) WHERE rn = 1
), parsed AS (
    SELECT file_name, CASE WHEN json_valid(raw_text) THEN raw_text::JSON END AS doc FROM loaded
), entries AS (
    SELECT file_name, doc ->> '$.type' AS bundle_type, unnest(json_extract(doc, '$.entry[*]')) AS e
    FROM parsed WHERE json_type(doc, '$.entry') = 'ARRAY'
), records AS (
    SELECT file_name, bundle_type, e ->> '$.resource.resourceType' AS resource_type,
           e ->> '$.resource.id' AS resource_id, e -> '$.resource' AS r
    FROM entries
),
comps AS (
    SELECT resource_id AS observation_id, replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
           TRY_CAST(r ->> '$.effectiveDateTime' AS TIMESTAMPTZ) AS effective_at,
           unnest(range(json_array_length(r, '$.component')::BIGINT))::INTEGER AS component_index,
           unnest(json_extract(r, '$.component[*]')) AS c
    FROM records WHERE resource_type = 'Observation' AND json_type(r, '$.component') = 'ARRAY'
      AND json_array_length(r, '$.component') > 0
)
-- instants are returned as UTC wall-clock timestamps
SELECT * REPLACE (timezone('UTC', effective_at) AS effective_at) FROM (
SELECT observation_id, patient_id, component_index, c ->> '$.code.coding[0].code' AS code, c ->> '$.code.text' AS code_text,
       CASE WHEN json_type(c, '$.valueQuantity.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(c ->> '$.valueQuantity.value' AS DOUBLE) END AS value_num,
       c ->> '$.valueQuantity.unit' AS unit, c ->> '$.valueCodeableConcept.coding[0].code' AS value_code,
       c ->> '$.valueString' AS value_text, effective_at
FROM comps
)
