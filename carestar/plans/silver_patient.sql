-- silver_patient: patients with tolerant birth date (a bare year or year-month is
-- its first day), death instant in UTC, and the first address.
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
), p AS (
    SELECT *, r ->> '$.birthDate' AS b FROM records WHERE resource_type = 'Patient'
)
-- instants are returned as UTC wall-clock timestamps
SELECT * REPLACE (timezone('UTC', deceased_at) AS deceased_at) FROM (
SELECT resource_id AS patient_id, r ->> '$.gender' AS gender,
       CASE WHEN regexp_full_match(b, '[0-9]{4}') THEN make_date(b::INTEGER, 1, 1)
            WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}') THEN try(make_date(left(b, 4)::INTEGER, right(b, 2)::INTEGER, 1))
            ELSE TRY_CAST(b AS DATE) END AS birth_date,
       TRY_CAST(r ->> '$.deceasedDateTime' AS TIMESTAMPTZ) AS deceased_at,
       coalesce(json_type(r, '$.deceasedDateTime') <> 'NULL', false) AS is_deceased,
       r ->> '$.maritalStatus.coding[0].code' AS marital_status,
       r ->> '$.address[0].city' AS city, r ->> '$.address[0].state' AS state,
       r ->> '$.address[0].postalCode' AS postal_code, file_name
FROM p
)
