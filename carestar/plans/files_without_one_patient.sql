-- files_without_one_patient: transaction files whose entries do not hold exactly one Patient.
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
SELECT file_name, count(*) FILTER (WHERE resource_type = 'Patient') AS patients
FROM records WHERE bundle_type = 'transaction'
GROUP BY file_name HAVING count(*) FILTER (WHERE resource_type = 'Patient') <> 1
