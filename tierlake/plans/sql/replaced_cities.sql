SELECT record_id, regexp_replace(city, '[^a-z0-9]+', '_', 'g') AS city_replaced FROM brewery_snapshots
