WITH chosen AS (
  SELECT * FROM brewery_snapshots
  QUALIFY row_number() OVER (PARTITION BY brewery_id, snapshot_date ORDER BY landed_at DESC, record_id DESC) = 1
), f AS (
  SELECT brewery_id, snapshot_date, country FROM chosen
  QUALIFY row_number() OVER (PARTITION BY brewery_id ORDER BY snapshot_date) = 1
)
SELECT snapshot_date, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, count(*) AS new_breweries FROM f
WHERE snapshot_date > (SELECT min(snapshot_date) FROM brewery_snapshots) GROUP BY ALL
