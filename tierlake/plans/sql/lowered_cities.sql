SELECT record_id, lower(replace(city, 'İ', 'i' || chr(775))) AS city_lower FROM brewery_snapshots
