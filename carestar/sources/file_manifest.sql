-- file_manifest: the .json objects of the source listing with decoded names
-- (DuckDB's url_decode keeps a literal '+').
SELECT coalesce(try(url_decode(object_name)), object_name) AS name, object_size AS size, object_path AS path,
       (starts_with(coalesce(try(url_decode(object_name)), object_name), 'hospitalInformation')
        OR starts_with(coalesce(try(url_decode(object_name)), object_name), 'practitionerInformation')) AS is_reference
FROM source_objects
WHERE ends_with(object_name, '.json')
