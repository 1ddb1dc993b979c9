-- claims_by_type: claim amount per claim type.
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
), fact_claim AS (
    SELECT resource_id AS claim_id, replace(r ->> '$.patient.reference', 'urn:uuid:', '') AS patient_id,
           r ->> '$.type.coding[0].code' AS claim_type,
           CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.total.value' AS DOUBLE) END AS amount_usd,
           year(timezone('UTC', TRY_CAST(r ->> '$.billablePeriod.start' AS TIMESTAMPTZ)))::INTEGER AS billed_year
    FROM records WHERE resource_type = 'Claim'
)
SELECT claim_type, sum(amount_usd::DECIMAL(38, 10))::DOUBLE AS amount_usd FROM fact_claim GROUP BY claim_type
