WITH k AS (
  SELECT s.brewery_id, nullif(regexp_replace(lower(replace(trim(s.country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, coalesce(t.is_open, false) AS o
  FROM brewery_snapshots s LEFT JOIN brewery_types t ON lower(regexp_replace(s.brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) = t.brewery_type
  WHERE s.snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)
), b AS (SELECT country, brewery_id, max(CAST(o AS INTEGER)) AS o FROM k GROUP BY ALL)
SELECT country, CAST(sum(o) AS BIGINT) AS open_breweries, CAST(sum(1 - o) AS BIGINT) AS other_breweries FROM b GROUP BY ALL
