WITH v AS (
  SELECT record_id, latitude, longitude, (latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)) AS ok, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state, nullif(regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS city
  FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)
), c AS (SELECT country, state, city, avg(latitude) AS clat, avg(longitude) AS clon FROM v WHERE ok GROUP BY ALL)
SELECT v.record_id, CASE WHEN ok THEN latitude ELSE c.clat END AS latitude, CASE WHEN ok THEN longitude ELSE c.clon END AS longitude, NOT ok AS filled
FROM v LEFT JOIN c ON v.country IS NOT DISTINCT FROM c.country AND v.state IS NOT DISTINCT FROM c.state AND v.city IS NOT DISTINCT FROM c.city
