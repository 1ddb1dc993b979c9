-- silver_entries: one row per element of each loaded bundle's entry array,
-- with the greatest Patient id of the same file.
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
), arrays AS (
    SELECT file_name, doc ->> '$.type' AS bundle_type, json_extract(doc, '$.entry[*]') AS items,
           json_array_length(doc, '$.entry')::BIGINT AS n
    FROM parsed WHERE json_type(doc, '$.entry') = 'ARRAY' AND json_array_length(doc, '$.entry') > 0
), entries AS (
    SELECT file_name, bundle_type, unnest(range(n))::INTEGER AS entry_index, unnest(items) AS e FROM arrays
), flat AS (
    SELECT file_name, bundle_type, entry_index,
           e ->> '$.fullUrl' AS full_url,
           e ->> '$.resource.resourceType' AS resource_type,
           e ->> '$.resource.id' AS resource_id
    FROM entries
)
SELECT *, max(CASE WHEN resource_type = 'Patient' THEN resource_id END) OVER (PARTITION BY file_name) AS patient_id
FROM flat
