-- check_batch_against_profile: golden counts per type against loaded entries.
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
    SELECT unnest(json_extract(doc, '$.entry[*]')) ->> '$.resource.resourceType' AS resource_type
    FROM parsed WHERE json_type(doc, '$.entry') = 'ARRAY'
), actual AS (
    SELECT resource_type, count(*) AS actual FROM entries WHERE resource_type IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT resource_type, sum(expected) AS expected FROM expected_counts GROUP BY ALL
)
SELECT coalesce(e.resource_type, a.resource_type) AS resource_type, e.expected::BIGINT AS expected, a.actual,
       CASE WHEN e.expected = a.actual THEN 'MATCH' ELSE 'DIFFERENT' END AS verdict
FROM expected e FULL OUTER JOIN actual a ON e.resource_type = a.resource_type
