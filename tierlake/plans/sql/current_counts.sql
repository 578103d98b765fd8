SELECT lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS brewery_type, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state, nullif(regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS city,
       count(DISTINCT brewery_id) AS brewery_count
FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots) GROUP BY ALL
