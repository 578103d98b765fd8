-- Every current brewery against every open one.
WITH chosen AS (
  SELECT arg_max(s, (landed_at, record_id)) AS s
  FROM brewery_snapshots s WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)
  GROUP BY brewery_id
), placed AS (
  SELECT s.brewery_id AS id, radians(s.latitude) AS lat, radians(s.longitude) AS lon,
         lower(trim(s.brewery_type)) IN (SELECT brewery_type FROM brewery_types WHERE is_open) AS is_open
  FROM chosen
  WHERE s.latitude BETWEEN -90 AND 90 AND s.longitude BETWEEN -180 AND 180 AND NOT (s.latitude = 0 AND s.longitude = 0)
), pairs AS (
  SELECT a.id AS brewery_id, b.id AS neighbour_id,
         2 * 6371.0088 * asin(least(1, sqrt(sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS distance_km
  FROM placed a JOIN placed b ON a.id <> b.id AND b.is_open
), ranked AS (
  SELECT brewery_id, row_number() OVER (PARTITION BY brewery_id ORDER BY distance_km, neighbour_id) AS neighbour_rank, neighbour_id, distance_km
  FROM pairs
)
SELECT brewery_id, neighbour_rank, neighbour_id, distance_km FROM ranked WHERE neighbour_rank <= 5
