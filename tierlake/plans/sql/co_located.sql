WITH chosen AS (
  SELECT * FROM brewery_snapshots
  QUALIFY row_number() OVER (PARTITION BY brewery_id, snapshot_date ORDER BY landed_at DESC, record_id DESC) = 1
), p AS (SELECT brewery_id, latitude, longitude FROM chosen WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots) AND (latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)))
SELECT a.brewery_id AS brewery_a, b.brewery_id AS brewery_b, 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) AS distance_km
FROM p a JOIN p b ON a.brewery_id < b.brewery_id
WHERE 2 * 6371.0088 * asin(sqrt(least(1.0, greatest(0.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))) <= 0.1
