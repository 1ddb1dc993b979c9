-- conditions_by_age_band: distinct patients of the ten top clinical conditions per age band.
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
), patient AS (
    SELECT resource_id AS patient_id, r ->> '$.gender' AS gender,
           CASE WHEN regexp_full_match(b, '[0-9]{4}') THEN make_date(b::INTEGER, 1, 1)
                WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}') THEN try(make_date(left(b, 4)::INTEGER, right(b, 2)::INTEGER, 1))
                ELSE TRY_CAST(b AS DATE) END AS birth_date,
           TRY_CAST(r ->> '$.deceasedDateTime' AS TIMESTAMPTZ) AS deceased_at,
           coalesce(json_type(r, '$.deceasedDateTime') <> 'NULL', false) AS is_deceased,
           r ->> '$.maritalStatus.coding[0].code' AS marital_status, r ->> '$.address[0].city' AS city
    FROM p
), aged AS (
    SELECT *, coalesce(CAST(timezone('UTC', deceased_at) AS DATE), DATE '2022-04-12') AS e FROM patient
), ages AS (
    SELECT *, floor((12 * (year(e) - year(birth_date)) + (month(e) - month(birth_date))
                     - CASE WHEN day(e) < day(birth_date) AND NOT (e = last_day(e) AND birth_date = last_day(birth_date))
                            THEN 1 ELSE 0 END) / 12)::BIGINT AS age_years
    FROM aged
), dim AS (
    SELECT patient_id, gender, birth_date, is_deceased,
           CASE WHEN is_deceased THEN 'Deceased' ELSE 'Alive' END AS vital_status,
           year(timezone('UTC', deceased_at))::INTEGER AS death_year, age_years,
           CASE WHEN age_years < 18 THEN '0-17' WHEN age_years < 35 THEN '18-34' WHEN age_years < 50 THEN '35-49'
                WHEN age_years < 65 THEN '50-64' WHEN age_years < 80 THEN '65-79' ELSE '80+' END AS age_band,
           marital_status, city
    FROM ages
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
), top AS (
    SELECT condition, count(DISTINCT patient_id) AS n FROM fact_condition WHERE condition_kind = 'Clinical condition'
    GROUP BY condition ORDER BY n DESC, condition ASC NULLS FIRST LIMIT 10
), cells AS (
    SELECT f.condition, d.age_band, count(DISTINCT f.patient_id) AS n
    FROM fact_condition f JOIN dim d USING (patient_id)
    WHERE f.condition_kind = 'Clinical condition'
      AND EXISTS (SELECT 1 FROM top t WHERE t.condition IS NOT DISTINCT FROM f.condition)
    GROUP BY ALL
)
SELECT t.condition,
       max(CASE WHEN c.age_band = '0-17' THEN c.n END) AS band_0_17,
       max(CASE WHEN c.age_band = '18-34' THEN c.n END) AS band_18_34,
       max(CASE WHEN c.age_band = '35-49' THEN c.n END) AS band_35_49,
       max(CASE WHEN c.age_band = '50-64' THEN c.n END) AS band_50_64,
       max(CASE WHEN c.age_band = '65-79' THEN c.n END) AS band_65_79,
       max(CASE WHEN c.age_band = '80+' THEN c.n END) AS band_80_plus
FROM top t LEFT JOIN cells c ON c.condition IS NOT DISTINCT FROM t.condition
GROUP BY t.condition
