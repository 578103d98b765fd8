SELECT brewery_type, count(*) AS record_count, CAST(1 AS INTEGER) AS data_files FROM brewery_snapshots GROUP BY ALL
