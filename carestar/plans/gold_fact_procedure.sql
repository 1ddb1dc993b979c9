-- gold_fact_procedure: procedures with tag-free names and UTC performed date.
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
p AS (
    SELECT resource_id AS procedure_id, replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
           replace(r ->> '$.encounter.reference', 'urn:uuid:', '') AS encounter_id, r ->> '$.code.text' AS t, TRY_CAST(r ->> '$.performedPeriod.start' AS TIMESTAMPTZ) AS s
    FROM records WHERE resource_type = 'Procedure'
)
SELECT procedure_id, patient_id, encounter_id,
       CASE WHEN ends_with(t, ' (procedure)') THEN left(t, length(t) - 12)
            WHEN ends_with(t, ' (regime/therapy)') THEN left(t, length(t) - 17) ELSE t END AS procedure,
       CAST(timezone('UTC', s) AS DATE) AS performed_date, year(timezone('UTC', s))::INTEGER AS performed_year
FROM p
