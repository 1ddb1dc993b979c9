-- profile_top_codes: ten most frequent codings per type, ties by system, code, display (NULL first).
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
),
codings AS (
    SELECT resource_type, unnest(coalesce(json_extract(r, '$.code.coding[*]'), []) ||
                                 coalesce(json_extract(r, '$.vaccineCode.coding[*]'), []) ||
                                 coalesce(json_extract(r, '$.medicationCodeableConcept.coding[*]'), [])) AS c
    FROM records
), counted AS (
    SELECT resource_type, c ->> '$.system' AS system, c ->> '$.code' AS code, c ->> '$.display' AS display, count(*) AS n
    FROM codings GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY resource_type
                                 ORDER BY n DESC, system ASC NULLS FIRST, code ASC NULLS FIRST, display ASC NULLS FIRST) AS rank
    FROM counted
)
SELECT resource_type, rank::INTEGER AS rank, system, code, display, n FROM ranked WHERE rank <= 10
