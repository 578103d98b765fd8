SELECT record_id, brewery_id, latitude, longitude,
  CASE WHEN (latitude IS NULL) <> (longitude IS NULL) THEN 'half_missing'
       WHEN NOT latitude BETWEEN -90 AND 90 THEN 'lat_out_of_range'
       WHEN NOT longitude BETWEEN -180 AND 180 THEN 'lon_out_of_range'
       ELSE 'zero_zero' END AS reason
FROM brewery_snapshots
WHERE ((latitude IS NULL) <> (longitude IS NULL))
   OR (latitude IS NOT NULL AND longitude IS NOT NULL AND (NOT latitude BETWEEN -90 AND 90 OR NOT longitude BETWEEN -180 AND 180 OR (latitude = 0 AND longitude = 0)))
