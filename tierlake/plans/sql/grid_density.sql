SELECT CAST(floor(latitude * 10) AS INTEGER) AS cell_lat, CAST(floor(longitude * 10) AS INTEGER) AS cell_lon,
       count(DISTINCT brewery_id) AS brewery_count
FROM brewery_snapshots WHERE snapshot_date = (SELECT max(snapshot_date) FROM brewery_snapshots) AND (latitude IS NOT NULL AND longitude IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)) GROUP BY ALL
