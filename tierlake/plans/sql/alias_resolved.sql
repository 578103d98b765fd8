WITH k AS (
  SELECT brewery_id, regexp_replace(nfc_normalize(country), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS c, regexp_replace(nfc_normalize(state), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS s
  FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots)
), r AS (
  SELECT k.brewery_id, coalesce(ac.canonical, k.c) AS country, coalesce(ast.canonical, k.s) AS state
  FROM k LEFT JOIN location_aliases ac ON ac.kind = 'country' AND ac.alias = k.c
         LEFT JOIN location_aliases ast ON ast.kind = 'state' AND ast.alias = k.s
)
SELECT nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state, count(DISTINCT brewery_id) AS brewery_count FROM r GROUP BY ALL
