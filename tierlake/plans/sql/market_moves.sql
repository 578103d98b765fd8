WITH chosen AS (
  SELECT * FROM brewery_snapshots
  QUALIFY row_number() OVER (PARTITION BY brewery_id, snapshot_date ORDER BY landed_at DESC, record_id DESC) = 1
), o AS (
  SELECT brewery_id, snapshot_date AS d, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state FROM chosen
  WHERE lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN (SELECT brewery_type FROM brewery_types WHERE is_open)
), dates AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS prev FROM (SELECT DISTINCT snapshot_date AS d FROM brewery_snapshots)
), n AS (SELECT dates.d AS at, o.* FROM o JOIN dates USING (d) WHERE prev IS NOT NULL
), p AS (SELECT dates.d AS at, o.* FROM o JOIN dates ON o.d = dates.prev
), moves AS (
  SELECT coalesce(n.at, p.at) AS snapshot_date, CASE WHEN n.at IS NULL THEN p.country ELSE n.country END AS country,
         CASE WHEN n.at IS NULL THEN p.state ELSE n.state END AS state, n.at IS NOT NULL AS now, p.at IS NOT NULL AS before
  FROM n FULL JOIN p ON n.at = p.at AND n.brewery_id = p.brewery_id
    AND coalesce(n.country, '') = coalesce(p.country, '') AND coalesce(n.state, '') = coalesce(p.state, '')
)
SELECT snapshot_date, country, state, count(*) FILTER (now) AS open_count, count(*) FILTER (now AND NOT before) AS opened,
       count(*) FILTER (before AND NOT now) AS closed
FROM moves GROUP BY ALL
