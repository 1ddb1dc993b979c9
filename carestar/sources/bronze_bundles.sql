-- bronze_bundles: one row per loaded file (the earliest version of each path,
-- ties broken by the smaller text) with the envelope of its JSON document.
-- Text that is not JSON keeps its row with NULLs.  (DuckDB's parser accepts a
-- repeated key, which the pipeline treats as unparseable; the input tables
-- hold no such document.)
WITH files AS (
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM bundle_files
    UNION ALL
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM directory_files
), loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_modified, raw_text) AS rn FROM files
    ) WHERE rn = 1
), parsed AS (
    SELECT *, CASE WHEN json_valid(raw_text) THEN raw_text::JSON END AS doc FROM loaded
)
-- instants are returned as UTC wall-clock timestamps
SELECT * REPLACE (timezone('UTC', file_modified) AS file_modified) FROM (
SELECT file_name, file_size, file_modified,
       doc ->> '$.resourceType' AS bundle_resource_type,
       doc ->> '$.type' AS bundle_type,
       CASE WHEN json_type(doc, '$.entry') = 'ARRAY' THEN json_array_length(doc, '$.entry')::INTEGER END AS record_count
FROM parsed
)
