WITH k AS (
  SELECT brewery_id, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state, nullif(regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS city
  FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)
), c AS (
  SELECT country, state, city, count(DISTINCT brewery_id) AS brewery_count FROM k
  WHERE country IS NOT NULL AND city IS NOT NULL GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY brewery_count DESC, state ASC NULLS FIRST, city ASC NULLS FIRST) AS INTEGER) AS rank FROM c
)
SELECT country, rank, state, city, brewery_count FROM r WHERE rank <= 3
