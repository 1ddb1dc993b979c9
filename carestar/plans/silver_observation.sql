-- silver_observation: observations with the value shape resolved into typed columns.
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
)
-- instants are returned as UTC wall-clock timestamps
SELECT * REPLACE (timezone('UTC', effective_at) AS effective_at) FROM (
SELECT resource_id AS observation_id, replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
       replace(r ->> '$.encounter.reference', 'urn:uuid:', '') AS encounter_id, r ->> '$.status' AS status,
       r ->> '$.category[0].coding[0].code' AS category, r ->> '$.code.coding[0].system' AS code_system,
       r ->> '$.code.coding[0].code' AS code, r ->> '$.code.text' AS code_text,
       TRY_CAST(r ->> '$.effectiveDateTime' AS TIMESTAMPTZ) AS effective_at,
       CASE WHEN coalesce(json_type(r, '$.valueQuantity') <> 'NULL', false) THEN 'quantity' WHEN coalesce(json_type(r, '$.component') <> 'NULL', false) THEN 'component'
            WHEN coalesce(json_type(r, '$.valueCodeableConcept') <> 'NULL', false) THEN 'code' WHEN coalesce(json_type(r, '$.valueString') <> 'NULL', false) THEN 'text' END
           AS value_type,
       CASE WHEN json_type(r, '$.valueQuantity.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.valueQuantity.value' AS DOUBLE) END AS value_num,
       r ->> '$.valueQuantity.unit' AS unit, r ->> '$.valueCodeableConcept.coding[0].code' AS value_code,
       r ->> '$.valueCodeableConcept.text' AS value_code_text, r ->> '$.valueString' AS value_text,
       CASE WHEN json_type(r, '$.component') = 'ARRAY' THEN json_array_length(r, '$.component')::INTEGER END
           AS component_count,
       file_name
FROM records WHERE resource_type = 'Observation'
)
