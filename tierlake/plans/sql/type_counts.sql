SELECT brewery_type, count(*) AS record_count FROM brewery_snapshots GROUP BY ALL
