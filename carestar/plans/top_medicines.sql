-- top_medicines: ten medicines by prescriptions, ties by name (NULL first).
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
), fact_medication AS (
    SELECT resource_id AS medication_request_id, replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
           r ->> '$.medicationCodeableConcept.text' AS medicine, year(timezone('UTC', TRY_CAST(r ->> '$.authoredOn' AS TIMESTAMPTZ)))::INTEGER AS prescribed_year
    FROM records WHERE resource_type = 'MedicationRequest'
)
SELECT medicine, count(*) AS prescriptions FROM fact_medication GROUP BY medicine
ORDER BY prescriptions DESC, medicine ASC NULLS FIRST LIMIT 10
