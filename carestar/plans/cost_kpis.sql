-- cost_kpis: claim total, claim count and average institutional cost per visit.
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
), prac AS (
    SELECT resource_id AS practitioner_id, r ->> '$.identifier[0].value' AS npi FROM records WHERE resource_type = 'Practitioner'
), org AS (
    SELECT resource_id AS organization_id, r ->> '$.identifier[0].value' AS link_key FROM records WHERE resource_type = 'Organization'
), loc AS (
    SELECT resource_id AS location_id, r ->> '$.identifier[0].value' AS link_key FROM records WHERE resource_type = 'Location'
), enc AS (
    SELECT resource_id AS encounter_id, replace(r ->> '$.subject.reference', 'urn:uuid:', '') AS patient_id,
           r ->> '$.status' AS status, r ->> '$.class.code' AS class_code,
           r ->> '$.type[0].coding[0].code' AS type_code, r ->> '$.type[0].text' AS type_text,
           TRY_CAST(r ->> '$.period.start' AS TIMESTAMPTZ) AS start_at,
           TRY_CAST(r ->> '$.period.end' AS TIMESTAMPTZ) AS end_at,
           r ->> '$.reasonCode[0].coding[0].code' AS reason_code,
           r ->> '$.reasonCode[0].coding[0].display' AS reason_text,
           r ->> '$.participant[0].individual.reference' AS practitioner_link,
           r ->> '$.serviceProvider.reference' AS organization_link,
           r ->> '$.location[0].location.reference' AS location_link, file_name
    FROM records WHERE resource_type = 'Encounter'
), keyed AS (
    SELECT *, split_part(practitioner_link, '|', 2) AS pk, split_part(organization_link, '|', 2) AS ok,
           split_part(location_link, '|', 2) AS lk
    FROM enc
), silver_encounter AS (
    SELECT k.encounter_id, k.patient_id, k.status, k.class_code, k.type_code, k.type_text, k.start_at, k.end_at,
           k.reason_code, k.reason_text, k.practitioner_link, k.organization_link, k.location_link, k.file_name,
           p.practitioner_id, o.organization_id,
           coalesce(li.location_id, lid.location_id) AS location_id,
           CASE WHEN li.location_id IS NOT NULL THEN 'identifier' WHEN lid.location_id IS NOT NULL THEN 'id' END
               AS location_match
    FROM keyed k
    LEFT JOIN prac p ON p.npi = k.pk
    LEFT JOIN org o ON o.link_key = k.ok
    LEFT JOIN loc li ON li.link_key = k.lk
    LEFT JOIN loc lid ON lid.location_id = k.lk AND NOT EXISTS (SELECT 1 FROM loc x WHERE x.link_key = k.lk)
), claims AS (
    SELECT replace(r ->> '$.item[0].encounter[0].reference', 'urn:uuid:', '') AS encounter_id,
           r ->> '$.type.coding[0].code' AS claim_type,
           CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.total.value' AS DOUBLE) END AS total_amount
    FROM records WHERE resource_type = 'Claim'
), cost AS (
    SELECT encounter_id, sum(total_amount::DECIMAL(38, 10))::DOUBLE AS claim_cost_usd FROM claims
    WHERE claim_type = 'institutional' AND encounter_id IS NOT NULL GROUP BY encounter_id
), fact AS (
    SELECT e.encounter_id, e.patient_id, e.class_code,
           CASE e.class_code WHEN 'AMB' THEN 'Outpatient' WHEN 'EMER' THEN 'Emergency' WHEN 'IMP' THEN 'Inpatient'
                WHEN 'HH' THEN 'Home health' WHEN 'VR' THEN 'Virtual' ELSE e.class_code END AS visit_class,
           e.type_text AS visit_type, e.reason_text,
           CAST(timezone('UTC', e.start_at) AS DATE) AS visit_date, year(timezone('UTC', e.start_at))::INTEGER AS visit_year,
           round((epoch(e.end_at)::BIGINT - epoch(e.start_at)::BIGINT)::DECIMAL(20, 0) / 60, 1)::DOUBLE AS duration_minutes,
           e.organization_id, e.practitioner_id, e.location_id, e.location_match, c.claim_cost_usd
    FROM silver_encounter e LEFT JOIN cost c USING (encounter_id)
), fact_claim AS (
    SELECT resource_id AS claim_id, replace(r ->> '$.patient.reference', 'urn:uuid:', '') AS patient_id,
           r ->> '$.type.coding[0].code' AS claim_type,
           CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.total.value' AS DOUBLE) END AS amount_usd,
           year(timezone('UTC', TRY_CAST(r ->> '$.billablePeriod.start' AS TIMESTAMPTZ)))::INTEGER AS billed_year
    FROM records WHERE resource_type = 'Claim'
)
SELECT (SELECT sum(amount_usd::DECIMAL(38, 10))::DOUBLE FROM fact_claim) AS claim_total,
       (SELECT count(*) FROM fact_claim) AS claims,
       (SELECT avg(claim_cost_usd) FROM fact) AS avg_cost_per_visit
