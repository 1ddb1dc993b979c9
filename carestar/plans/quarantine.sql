-- quarantine: every broken rule, one row each (Q3 directory links, Q2 local
-- links, Q4 required values), with the offending value and a fixed reason.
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
           TRY_CAST(r ->> '$.period.start' AS TIMESTAMPTZ) AS start_at,
           r ->> '$.participant[0].individual.reference' AS practitioner_link,
           r ->> '$.serviceProvider.reference' AS organization_link,
           r ->> '$.location[0].location.reference' AS location_link, file_name
    FROM records WHERE resource_type = 'Encounter'
), keyed AS (
    SELECT *, split_part(practitioner_link, '|', 2) AS pk, split_part(organization_link, '|', 2) AS ok,
           split_part(location_link, '|', 2) AS lk
    FROM enc
), silver_encounter AS (
    SELECT k.*, p.practitioner_id, o.organization_id, coalesce(li.location_id, lid.location_id) AS location_id
    FROM keyed k
    LEFT JOIN prac p ON p.npi = k.pk
    LEFT JOIN org o ON o.link_key = k.ok
    LEFT JOIN loc li ON li.link_key = k.lk
    LEFT JOIN loc lid ON lid.location_id = k.lk AND NOT EXISTS (SELECT 1 FROM loc x WHERE x.link_key = k.lk)
), clinical AS (
    SELECT resource_type, resource_id,
           replace(coalesce(r ->> '$.subject.reference', CASE WHEN resource_type IN ('Immunization', 'Claim') THEN r ->> '$.patient.reference' END), 'urn:uuid:', '') AS subj,
           CASE WHEN resource_type = 'Claim' THEN replace(r ->> '$.item[0].encounter[0].reference', 'urn:uuid:', '')
                ELSE replace(r ->> '$.encounter.reference', 'urn:uuid:', '') END AS encounter_id,
           r, file_name
    FROM records
    WHERE resource_type IN ('Condition', 'Procedure', 'Immunization', 'MedicationRequest', 'Observation', 'Claim')
), clinical_links AS (
    SELECT resource_type, resource_id,
           CASE WHEN resource_type IN ('Immunization', 'Claim') THEN replace(r ->> '$.patient.reference', 'urn:uuid:', '')
                ELSE replace(r ->> '$.subject.reference', 'urn:uuid:', '') END AS patient_id,
           encounter_id, r, file_name
    FROM clinical
), q3 AS (
    SELECT 'Q3' AS rule_id, 'Encounter' AS resource_type, encounter_id AS resource_id, patient_id, 'practitioner' AS field,
           practitioner_link AS original_value, 'No practitioner with this NPI in the reference file' AS reason, file_name
    FROM silver_encounter WHERE practitioner_link IS NOT NULL AND practitioner_id IS NULL
    UNION ALL
    SELECT 'Q3', 'Encounter', encounter_id, patient_id, 'organization', organization_link,
           'No organization with this identifier in the reference file', file_name
    FROM silver_encounter WHERE organization_link IS NOT NULL AND organization_id IS NULL
    UNION ALL
    SELECT 'Q3', 'Encounter', encounter_id, patient_id, 'location', location_link,
           'No location with this identifier in the reference file', file_name
    FROM silver_encounter WHERE location_link IS NOT NULL AND location_id IS NULL
    UNION ALL
    SELECT 'Q3', resource_type, resource_id, patient_id, 'location', r ->> '$.location.reference',
           'No location with this identifier in the reference file', file_name
    FROM clinical_links
    WHERE resource_type IN ('Procedure', 'Immunization') AND r ->> '$.location.reference' IS NOT NULL
      AND split_part(r ->> '$.location.reference', '|', 2) NOT IN (SELECT link_key FROM loc WHERE link_key IS NOT NULL)
      AND split_part(r ->> '$.location.reference', '|', 2) NOT IN (SELECT location_id FROM loc WHERE location_id IS NOT NULL)
    UNION ALL
    SELECT 'Q3', resource_type, resource_id, patient_id, 'requester', r ->> '$.requester.reference',
           'No practitioner with this NPI in the reference file', file_name
    FROM clinical_links
    WHERE resource_type = 'MedicationRequest' AND r ->> '$.requester.reference' IS NOT NULL
      AND split_part(r ->> '$.requester.reference', '|', 2) NOT IN (SELECT npi FROM prac WHERE npi IS NOT NULL)
    UNION ALL
    SELECT 'Q3', resource_type, resource_id, patient_id, 'provider', r ->> '$.provider.reference',
           'No organization with this identifier in the reference file', file_name
    FROM clinical_links
    WHERE resource_type = 'Claim' AND r ->> '$.provider.reference' IS NOT NULL
      AND split_part(r ->> '$.provider.reference', '|', 2) NOT IN (SELECT link_key FROM org WHERE link_key IS NOT NULL)
), q2 AS (
    SELECT 'Q2' AS rule_id, resource_type, resource_id, patient_id, 'encounter' AS field, encounter_id AS original_value,
           'Visit id not found among this dataset''s encounters' AS reason, file_name
    FROM clinical_links
    WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM silver_encounter WHERE encounter_id IS NOT NULL)
    UNION ALL
    SELECT 'Q2', 'Encounter', encounter_id, patient_id, 'patient', patient_id,
           'Patient id not found among this dataset''s patients', file_name
    FROM silver_encounter
    WHERE patient_id IS NULL
       OR patient_id NOT IN (SELECT resource_id FROM records WHERE resource_type = 'Patient' AND resource_id IS NOT NULL)
), q4 AS (
    SELECT 'Q4' AS rule_id, 'Patient' AS resource_type, resource_id, resource_id AS patient_id, 'birth_date' AS field,
           NULL::VARCHAR AS original_value, 'Birth date missing or not a valid date' AS reason, file_name
    FROM records
    WHERE resource_type = 'Patient' AND (CASE
        WHEN regexp_full_match(r ->> '$.birthDate', '[0-9]{4}') THEN make_date((r ->> '$.birthDate')::INTEGER, 1, 1)
        WHEN regexp_full_match(r ->> '$.birthDate', '[0-9]{4}-[0-9]{2}')
            THEN try(make_date(left(r ->> '$.birthDate', 4)::INTEGER, right(r ->> '$.birthDate', 2)::INTEGER, 1))
        ELSE TRY_CAST(r ->> '$.birthDate' AS DATE) END) IS NULL
    UNION ALL
    SELECT 'Q4', 'Encounter', encounter_id, patient_id, 'start_at', NULL, 'Visit start missing or not a valid timestamp',
           file_name
    FROM silver_encounter WHERE start_at IS NULL
    UNION ALL
    SELECT 'Q4', 'Observation', resource_id, patient_id, 'value', NULL,
           'Observation has none of the four known value shapes', file_name
    FROM clinical_links
    WHERE resource_type = 'Observation'
      AND NOT coalesce(json_type(r, '$.valueQuantity') <> 'NULL', false)
      AND NOT coalesce(json_type(r, '$.component') <> 'NULL', false)
      AND NOT coalesce(json_type(r, '$.valueCodeableConcept') <> 'NULL', false)
      AND NOT coalesce(json_type(r, '$.valueString') <> 'NULL', false)
)
SELECT * FROM q3 UNION ALL SELECT * FROM q2 UNION ALL SELECT * FROM q4
