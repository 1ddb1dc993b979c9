-- duplicate_resource_ids: (type, id) pairs held by more than one entry.
WITH files AS (
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM bundle_files
    UNION ALL
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM directory_files
), loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_modified, raw_text) AS rn FROM files
    ) WHERE rn = 1
), parsed AS (
    SELECT CASE WHEN json_valid(raw_text) THEN raw_text::JSON END AS doc FROM loaded
), entries AS (
    SELECT unnest(json_extract(doc, '$.entry[*]')) AS e FROM parsed WHERE json_type(doc, '$.entry') = 'ARRAY'
)
SELECT e ->> '$.resource.resourceType' AS resource_type, e ->> '$.resource.id' AS resource_id,
       count(*) AS occurrences
FROM entries GROUP BY ALL HAVING count(*) > 1
