-- silver_location: locations, name or else description, address as one object, position as numbers.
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
SELECT resource_id AS location_id, r ->> '$.identifier[0].value' AS link_key, r ->> '$.mode' AS mode,
       r ->> '$.physicalType.coding[0].display' AS physical_type,
       coalesce(r ->> '$.name', r ->> '$.description') AS name,
       r ->> '$.address.city' AS city, r ->> '$.address.state' AS state, r ->> '$.address.postalCode' AS postal_code,
       CASE WHEN json_type(r, '$.position.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.position.latitude' AS DOUBLE) END AS latitude, CASE WHEN json_type(r, '$.position.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
                THEN TRY_CAST(r ->> '$.position.longitude' AS DOUBLE) END AS longitude,
       r ->> '$.managingOrganization.identifier.value' AS organization_link_key, file_name
FROM records WHERE resource_type = 'Location'
