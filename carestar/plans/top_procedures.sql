-- top_procedures: ten procedures (tag-free names) by count, ties by name (NULL first).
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
), fact_procedure AS (
    SELECT resource_id AS procedure_id, r ->> '$.code.text' AS t FROM records WHERE resource_type = 'Procedure'
), procs AS (
    SELECT CASE WHEN ends_with(t, ' (procedure)') THEN left(t, length(t) - 12)
                WHEN ends_with(t, ' (regime/therapy)') THEN left(t, length(t) - 17)
                ELSE t END AS procedure
    FROM fact_procedure
)
SELECT procedure, count(*) AS procedures_done FROM procs GROUP BY procedure
ORDER BY procedures_done DESC, procedure ASC NULLS FIRST LIMIT 10
