SELECT record_id, trim(city, ' ') AS city_trimmed FROM brewery_snapshots
