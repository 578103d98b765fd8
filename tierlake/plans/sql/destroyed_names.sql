WITH v AS (
  SELECT unnest([{'column_name': 'country', 'raw': country}, {'column_name': 'state', 'raw': state}, {'column_name': 'city', 'raw': city}], recursive := true)
  FROM brewery_snapshots
), c AS (SELECT column_name, raw, count(*) AS records FROM v WHERE raw IS NOT NULL GROUP BY ALL)
SELECT column_name, raw, regexp_replace(lower(replace(trim(raw, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g') AS slug, records FROM c
WHERE regexp_matches(raw, '\pL') AND NOT regexp_matches(regexp_replace(lower(replace(trim(raw, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '[a-z0-9]')
