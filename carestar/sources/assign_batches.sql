-- assign_batches: batch 1 = sample + directory files; the rest by name in ceil(R / 4) chunks.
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
)
SELECT name, 1 AS batch FROM first
UNION ALL
SELECT name, (2 + floor(k / ceil(r / 4.0)))::INTEGER AS batch FROM rest
