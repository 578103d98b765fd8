WITH v AS (
  SELECT record_id, brewery_id, latitude, longitude, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state, nullif(regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS city
  FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots) AND (latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0))
), c AS (SELECT country, state, city, avg(latitude) AS clat, avg(longitude) AS clon FROM v GROUP BY ALL),
j AS (SELECT v.record_id, v.brewery_id, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(c.clat - v.latitude) / 2), 2) + cos(radians(v.latitude)) * cos(radians(c.clat)) * pow(sin(radians(c.clon - v.longitude) / 2), 2))))) AS distance_km
      FROM v JOIN c ON v.country IS NOT DISTINCT FROM c.country AND v.state IS NOT DISTINCT FROM c.state AND v.city IS NOT DISTINCT FROM c.city)
SELECT * FROM j WHERE distance_km > 50
