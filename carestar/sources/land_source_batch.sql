-- land_source_batch: what copying batch 1 does to each planned name: skipped when the landing folder
-- (latest version of each path, decoded names) holds the name with the source size, replaced when it
-- holds it with another size, else copied.
WITH manifest AS (
    SELECT coalesce(try(url_decode(object_name)), object_name) AS name, object_size AS size, object_path AS path
    FROM source_objects WHERE ends_with(object_name, '.json')
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY size, name, path) - 1 AS pos, count(*) OVER () AS total FROM manifest
), picks AS (
    SELECT DISTINCT floor(i * (total::DOUBLE / 50))::BIGINT AS pos
    FROM (SELECT DISTINCT total FROM ranked), range(50) AS r(i)
), first AS (
    SELECT name FROM ranked JOIN picks USING (pos)
    UNION
    SELECT name FROM manifest
    WHERE starts_with(name, 'hospitalInformation') OR starts_with(name, 'practitionerInformation')
), rest AS (
    SELECT name, row_number() OVER (ORDER BY name) - 1 AS k, count(*) OVER () AS r
    FROM (SELECT DISTINCT name FROM manifest WHERE name NOT IN (SELECT name FROM first))
), batches AS (
    SELECT name, 1 AS batch FROM first
    UNION ALL
    SELECT name, (2 + floor(k / ceil(r / 4.0)))::INTEGER FROM rest
), planned AS (
    SELECT b.name, min_by(m.size, m.path) AS size FROM batches b JOIN manifest m USING (name) WHERE b.batch = 1
    GROUP BY b.name
), landed_rows AS (
    SELECT file_path, file_name, file_size, file_modified FROM bundle_files
    UNION ALL
    SELECT file_path, file_name, file_size, file_modified FROM directory_files
), latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY file_modified DESC, file_size DESC) AS rn
        FROM landed_rows
    ) WHERE rn = 1
), landing AS (
    SELECT coalesce(try(url_decode(file_name)), file_name) AS name, file_size AS size FROM latest
)
SELECT p.name,
       CASE WHEN NOT EXISTS (SELECT 1 FROM landing l WHERE l.name = p.name) THEN 'copied'
            WHEN EXISTS (SELECT 1 FROM landing l WHERE l.name = p.name AND l.size = p.size) THEN 'skipped'
            ELSE 'replaced' END AS action
FROM planned p
