SELECT record_id, brewery_id, name, city FROM brewery_snapshots ORDER BY record_id LIMIT 5
