-- clinical_status_mix: clinical diagnoses per clinical status.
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
), cond AS (
    SELECT resource_id AS condition_id, replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
           r ->> '$.clinicalStatus.coding[0].code' AS clinical_status, r ->> '$.code.text' AS t,
           TRY_CAST(r ->> '$.onsetDateTime' AS TIMESTAMPTZ) AS onset_at, TRY_CAST(r ->> '$.abatementDateTime' AS TIMESTAMPTZ) AS abatement_at
    FROM records WHERE resource_type = 'Condition'
), fact_condition AS (
    SELECT condition_id, patient_id,
           CASE WHEN ends_with(t, '(finding)') THEN 'Social / other finding' ELSE 'Clinical condition' END AS condition_kind,
           CASE WHEN ends_with(t, ' (disorder)') THEN left(t, length(t) - 11)
                WHEN ends_with(t, ' (finding)') THEN left(t, length(t) - 10)
                WHEN ends_with(t, ' (situation)') THEN left(t, length(t) - 12)
                ELSE t END AS condition,
           clinical_status, year(timezone('UTC', onset_at))::INTEGER AS onset_year
    FROM cond
)
SELECT clinical_status, count(*) AS diagnoses FROM fact_condition
WHERE condition_kind = 'Clinical condition' GROUP BY clinical_status
