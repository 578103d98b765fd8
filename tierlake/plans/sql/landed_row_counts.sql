SELECT 'fetch_runs' AS table_name, count(*) AS row_count FROM fetch_runs
UNION ALL SELECT 'feed_pages', count(*) FROM feed_pages
UNION ALL SELECT 'bronze_files', count(*) FROM bronze_files
UNION ALL SELECT 'brewery_snapshots', count(*) FROM brewery_snapshots
