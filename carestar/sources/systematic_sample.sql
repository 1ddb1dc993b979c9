-- systematic_sample: positions floor(i * (N / 50)) of the manifest ordered by size, then name.
WITH manifest AS (
    SELECT coalesce(try(url_decode(object_name)), object_name) AS name, object_size AS size, object_path AS path
    FROM source_objects WHERE ends_with(object_name, '.json')
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY size, name, path) - 1 AS pos, count(*) OVER () AS total FROM manifest
), picks AS (
    SELECT DISTINCT floor(i * (total::DOUBLE / 50))::BIGINT AS pos
    FROM (SELECT DISTINCT total FROM ranked), range(50) AS r(i)
)
SELECT name, size, path FROM ranked JOIN picks USING (pos)
