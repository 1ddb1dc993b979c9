-- silver_claim: claims with the visit of the first line item and a tolerant total.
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
-- instants are returned as UTC wall-clock timestamps
SELECT * REPLACE (timezone('UTC', billable_start) AS billable_start, timezone('UTC', billable_end) AS billable_end) FROM (
SELECT resource_id AS claim_id,
       replace(r ->> '$.patient.reference', 'urn:uuid:', '') AS patient_id,
       replace(r ->> '$.item[0].encounter[0].reference', 'urn:uuid:', '') AS encounter_id,
       r ->> '$.status' AS status, r ->> '$.type.coding[0].code' AS claim_type, r ->> '$.use' AS use,
       TRY_CAST(r ->> '$.billablePeriod.start' AS TIMESTAMPTZ) AS billable_start,
       TRY_CAST(r ->> '$.billablePeriod.end' AS TIMESTAMPTZ) AS billable_end,
       CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
            THEN TRY_CAST(r ->> '$.total.value' AS DOUBLE) END AS total_amount,
       r ->> '$.total.currency' AS currency,
       CASE WHEN json_type(r, '$.item') = 'ARRAY' THEN json_array_length(r, '$.item')::INTEGER END AS line_items,
       r ->> '$.provider.reference' AS provider_link, file_name
FROM records WHERE resource_type = 'Claim'
)
