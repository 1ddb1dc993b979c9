-- profile_text_damage: replacement characters and double-encoded UTF-8 in loaded files.
WITH files AS (
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM bundle_files
    UNION ALL
    SELECT file_path, file_name, file_size, file_modified, raw_text FROM directory_files
), loaded AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_modified, raw_text) AS rn FROM files
    ) WHERE rn = 1
)
SELECT sum(len(regexp_extract_all(raw_text, '\x{FFFD}')))::BIGINT AS replacement_chars,
       sum(len(regexp_extract_all(raw_text, '\x{C3}[\x{80}-\x{BF}]')))::BIGINT AS double_encoded
FROM loaded
