WITH chosen AS (
  SELECT * FROM brewery_snapshots
  QUALIFY row_number() OVER (PARTITION BY brewery_id, snapshot_date ORDER BY landed_at DESC, record_id DESC) = 1
),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots)),
b AS (SELECT c.*, d.prev FROM chosen c JOIN d USING (snapshot_date)),
a AS (SELECT c.*, d.snapshot_date AS nxt FROM chosen c JOIN d ON d.prev = c.snapshot_date)
SELECT coalesce(b.snapshot_date, a.nxt) AS snapshot_date, coalesce(b.brewery_id, a.brewery_id) AS brewery_id,
       CASE WHEN a.brewery_id IS NULL THEN 'added' WHEN b.brewery_id IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM b FULL JOIN a ON a.brewery_id = b.brewery_id AND a.nxt = b.snapshot_date
WHERE coalesce(b.prev, a.snapshot_date) IS NOT NULL
  AND (a.brewery_id IS NULL OR b.brewery_id IS NULL OR a.name IS DISTINCT FROM b.name OR a.brewery_type IS DISTINCT FROM b.brewery_type OR a.address_1 IS DISTINCT FROM b.address_1 OR a.city IS DISTINCT FROM b.city OR a.state IS DISTINCT FROM b.state OR a.country IS DISTINCT FROM b.country OR a.postal_code IS DISTINCT FROM b.postal_code OR a.phone IS DISTINCT FROM b.phone OR a.website_url IS DISTINCT FROM b.website_url OR a.latitude IS DISTINCT FROM b.latitude OR a.longitude IS DISTINCT FROM b.longitude)
