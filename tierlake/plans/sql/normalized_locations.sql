SELECT record_id, brewery_id, name, regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g') AS country, regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g') AS state, regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g') AS city
FROM brewery_snapshots
