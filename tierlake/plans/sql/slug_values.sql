SELECT DISTINCT raw, regexp_replace(lower(replace(trim(raw, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g') AS slug
FROM (SELECT unnest([country, state, city]) AS raw FROM brewery_snapshots)
WHERE raw IS NOT NULL
