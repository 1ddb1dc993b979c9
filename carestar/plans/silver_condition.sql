-- silver_condition: diagnoses with the first coding and UTC instants.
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
SELECT * REPLACE (timezone('UTC', onset_at) AS onset_at, timezone('UTC', abatement_at) AS abatement_at, timezone('UTC', recorded_at) AS recorded_at) FROM (
SELECT resource_id AS condition_id,
       replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
       replace(r ->> '$.encounter.reference', 'urn:uuid:', '') AS encounter_id,
       r ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
       r ->> '$.verificationStatus.coding[0].code' AS verification_status,
       r ->> '$.code.coding[0].system' AS code_system, r ->> '$.code.coding[0].code' AS code,
       r ->> '$.code.text' AS code_text,
       TRY_CAST(r ->> '$.onsetDateTime' AS TIMESTAMPTZ) AS onset_at,
       TRY_CAST(r ->> '$.abatementDateTime' AS TIMESTAMPTZ) AS abatement_at,
       TRY_CAST(r ->> '$.recordedDate' AS TIMESTAMPTZ) AS recorded_at,
       file_name
FROM records WHERE resource_type = 'Condition'
)
