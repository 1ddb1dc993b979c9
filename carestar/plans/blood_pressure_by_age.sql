-- blood_pressure_by_age: systolic and diastolic readings and averages per age band.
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
), obs AS (
    SELECT replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
           TRY_CAST(r ->> '$.effectiveDateTime' AS TIMESTAMPTZ) AS effective_at, r
    FROM records WHERE resource_type = 'Observation'
), quantity AS (
    SELECT patient_id, effective_at, r ->> '$.code.coding[0].code' AS code,
           CASE WHEN json_type(r, '$.valueQuantity.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.valueQuantity.value' AS DOUBLE) END AS value_num,
           r ->> '$.valueQuantity.unit' AS unit
    FROM obs WHERE coalesce(json_type(r, '$.valueQuantity') <> 'NULL', false)
), comps AS (
    SELECT patient_id, effective_at, unnest(json_extract(r, '$.component[*]')) AS c
    FROM obs WHERE json_type(r, '$.component') = 'ARRAY'
), bp AS (
    SELECT patient_id, effective_at, c ->> '$.code.coding[0].code' AS code,
           CASE WHEN json_type(c, '$.valueQuantity.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(c ->> '$.valueQuantity.value' AS DOUBLE) END AS value_num,
           c ->> '$.valueQuantity.unit' AS unit
    FROM comps
), readings AS (
    SELECT * FROM quantity UNION ALL SELECT * FROM bp WHERE code IN ('8480-6', '8462-4')
), names(code, measure, measure_group) AS (
    VALUES ('39156-5', 'BMI', 'Body'), ('29463-7', 'Body weight', 'Body'), ('8302-2', 'Body height', 'Body'),
           ('8480-6', 'Systolic BP', 'Heart'), ('8462-4', 'Diastolic BP', 'Heart'), ('8867-4', 'Heart rate', 'Heart'),
           ('9279-1', 'Respiratory rate', 'Heart'), ('4548-4', 'HbA1c', 'Diabetes'), ('2339-0', 'Glucose', 'Diabetes'),
           ('2093-3', 'Total cholesterol', 'Cholesterol'), ('2085-9', 'HDL cholesterol', 'Cholesterol'),
           ('18262-6', 'LDL cholesterol', 'Cholesterol'), ('2571-8', 'Triglycerides', 'Cholesterol'),
           ('718-7', 'Hemoglobin', 'Blood'), ('38483-4', 'Creatinine', 'Kidney'),
           ('72514-3', 'Pain score (0-10)', 'Wellbeing'), ('55758-7', 'PHQ-2 depression score', 'Wellbeing'),
           ('70274-6', 'GAD-7 anxiety score', 'Wellbeing')
), vitals AS (
    SELECT patient_id, measure, measure_group, value_num AS value, unit,
           CAST(timezone('UTC', effective_at) AS DATE) AS measured_date,
           year(timezone('UTC', effective_at))::INTEGER AS measured_year
    FROM readings JOIN names USING (code) WHERE value_num IS NOT NULL
)
SELECT d.age_band, v.measure, count(*) AS readings, avg(v.value) AS avg_value
FROM vitals v LEFT JOIN dim d USING (patient_id) WHERE v.measure IN ('Systolic BP', 'Diastolic BP') GROUP BY ALL
