WITH k AS (
  SELECT brewery_id, lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS brewery_type, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state
  FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)
), t AS (SELECT country, state, brewery_type, count(DISTINCT brewery_id) AS brewery_count FROM k GROUP BY ALL),
s AS (SELECT country, state, count(DISTINCT brewery_id) AS n FROM k GROUP BY ALL)
SELECT t.country, t.state, t.brewery_type, t.brewery_count, t.brewery_count / s.n AS share
FROM t JOIN s ON t.country IS NOT DISTINCT FROM s.country AND t.state IS NOT DISTINCT FROM s.state
