-- profile_files: count, bytes, size and entry-count spread of the loaded files.
WITH files AS (
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM bundle_files
    UNION ALL
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM directory_files
), loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_modified, raw_text) AS rn FROM files
    ) WHERE rn = 1
), counted AS (
    SELECT file_size,
           CASE WHEN json_valid(raw_text) AND json_type(raw_text::JSON, '$.entry') = 'ARRAY'
                THEN json_array_length(raw_text::JSON, '$.entry') END AS n
    FROM loaded
)
SELECT count(*) AS files, sum(file_size)::BIGINT AS total_bytes,
       min(file_size / 1000.0)::DOUBLE AS kb_min, median(file_size / 1000.0)::DOUBLE AS kb_median,
       max(file_size / 1000.0)::DOUBLE AS kb_max,
       min(n)::INTEGER AS entries_min, median(n)::DOUBLE AS entries_median, max(n)::INTEGER AS entries_max,
       sum(n)::BIGINT AS entries_total
FROM counted
