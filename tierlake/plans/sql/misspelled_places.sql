-- Distinct location keys of each level, compared in all pairs.
WITH named AS (
  SELECT 'country' AS level, country AS name FROM brewery_snapshots
  UNION ALL SELECT 'state', state FROM brewery_snapshots
  UNION ALL SELECT 'city', city FROM brewery_snapshots
), keys AS (
  SELECT level, nullif(regexp_replace(lower(replace(trim(name, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS key, count(*) AS records
  FROM named GROUP BY ALL
)
SELECT a.level, a.key, b.key AS similar_key, a.records, b.records AS similar_records
FROM keys a JOIN keys b ON a.level = b.level AND damerau_levenshtein(a.key, b.key) = 1
WHERE a.records < b.records OR (a.records = b.records AND a.key > b.key)
