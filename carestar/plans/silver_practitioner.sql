-- silver_practitioner: practitioners with NPI and a display name of prefix, given and family.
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
SELECT resource_id AS practitioner_id, r ->> '$.identifier[0].value' AS npi, r ->> '$.identifier[0].system' AS npi_system,
       concat_ws(' ', r ->> '$.name[0].prefix[0]', r ->> '$.name[0].given[0]', r ->> '$.name[0].family') AS display_name,
       r ->> '$.gender' AS gender, r ->> '$.address[0].city' AS city, r ->> '$.address[0].state' AS state, file_name
FROM records WHERE resource_type = 'Practitioner'
