-- landing_completeness: names planned for batch 1 that no landed file name equals.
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
), landed AS (
    SELECT coalesce(try(url_decode(file_name)), file_name) AS name FROM bundle_files
    UNION ALL
    SELECT coalesce(try(url_decode(file_name)), file_name) AS name FROM directory_files
)
SELECT name FROM first WHERE name NOT IN (SELECT name FROM landed)
