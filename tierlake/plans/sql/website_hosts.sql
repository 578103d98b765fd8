WITH h AS (
  SELECT brewery_id, regexp_replace(lower(regexp_extract(website_url, '^.*?://([^/:?#]*)', 1)), '^www\.', '') AS host
  FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots) AND website_url LIKE '%://%'
)
SELECT host, count(DISTINCT brewery_id) AS brewery_count FROM h WHERE host <> '' GROUP BY ALL
