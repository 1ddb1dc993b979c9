-- profile_bundle_types: files per bundle type, and the loaded files with fewer than two '_' in the name.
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
SELECT 'type' AS kind, doc ->> '$.type' AS bundle_type, NULL::VARCHAR AS name, count(*) AS files FROM parsed GROUP BY ALL
UNION ALL
SELECT 'non_patient_file', doc ->> '$.type', file_name, 1 FROM parsed WHERE length(file_name) - length(replace(file_name, '_', '')) < 2
