-- silver_immunization: vaccinations; the patient link is 'patient', not 'subject'.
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
SELECT * REPLACE (timezone('UTC', occurred_at) AS occurred_at) FROM (
SELECT resource_id AS immunization_id, replace(r ->> '$.patient.reference', 'urn:uuid:', '') AS patient_id, replace(r ->> '$.encounter.reference', 'urn:uuid:', '') AS encounter_id,
       r ->> '$.status' AS status, r ->> '$.vaccineCode.coding[0].system' AS code_system,
       r ->> '$.vaccineCode.coding[0].code' AS vaccine_code, r ->> '$.vaccineCode.text' AS vaccine_text,
       TRY_CAST(r ->> '$.occurrenceDateTime' AS TIMESTAMPTZ) AS occurred_at, r ->> '$.location.reference' AS location_link, file_name
FROM records WHERE resource_type = 'Immunization'
)
