-- claims_by_age_band: claim amount by the patient's age band (unmatched claims: NULL band).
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
), fact_claim AS (
    SELECT resource_id AS claim_id, replace(r ->> '$.patient.reference', 'urn:uuid:', '') AS patient_id,
           r ->> '$.type.coding[0].code' AS claim_type,
           CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.total.value' AS DOUBLE) END AS amount_usd,
           year(timezone('UTC', TRY_CAST(r ->> '$.billablePeriod.start' AS TIMESTAMPTZ)))::INTEGER AS billed_year
    FROM records WHERE resource_type = 'Claim'
)
SELECT d.age_band, sum(c.amount_usd::DECIMAL(38, 10))::DOUBLE AS amount_usd
FROM fact_claim c LEFT JOIN dim d USING (patient_id) GROUP BY d.age_band
