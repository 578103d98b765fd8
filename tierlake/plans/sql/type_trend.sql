WITH c AS (
  SELECT snapshot_date, lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS brewery_type, count(DISTINCT brewery_id) AS brewery_count FROM brewery_snapshots GROUP BY ALL
), d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots))
SELECT c.snapshot_date, c.brewery_type, c.brewery_count,
       CASE WHEN d.prev IS NULL THEN NULL ELSE c.brewery_count - coalesce(p.brewery_count, 0) END AS change
FROM c JOIN d USING (snapshot_date)
LEFT JOIN c p ON p.snapshot_date = d.prev AND p.brewery_type IS NOT DISTINCT FROM c.brewery_type
