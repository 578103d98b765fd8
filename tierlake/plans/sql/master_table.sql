WITH rows AS (
  SELECT brewery_id, snapshot_date, landed_at, record_id, name, phone, website_url, latitude, longitude,
         lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS kind,
         {'country': nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), ''),
          'state': nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), ''),
          'city': nullif(regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '')} AS place
  FROM brewery_snapshots
), picked AS (
  SELECT brewery_id,
         arg_max(name, (snapshot_date, landed_at, record_id)) FILTER (NOT regexp_full_match(name, '[\s\x{0B}\x{85}\p{Z}]*')) AS name,
         arg_max(kind, (snapshot_date, landed_at, record_id)) FILTER (kind IN (SELECT brewery_type FROM brewery_types)) AS brewery_type,
         arg_max(place, ((place.country IS NOT NULL)::INT + (place.state IS NOT NULL)::INT + (place.city IS NOT NULL)::INT,
                         snapshot_date, landed_at, record_id)) AS place,
         arg_max({'lat': latitude, 'lon': longitude}, (snapshot_date, landed_at, record_id)) FILTER (latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)) AS point,
         arg_max(phone, (snapshot_date, landed_at, record_id)) FILTER (NOT regexp_full_match(phone, '[\s\x{0B}\x{85}\p{Z}]*')) AS phone,
         arg_max(website_url, (snapshot_date, landed_at, record_id)) FILTER (NOT regexp_full_match(website_url, '[\s\x{0B}\x{85}\p{Z}]*')) AS website_url,
         max(snapshot_date) AS last_seen
  FROM rows GROUP BY brewery_id
)
SELECT brewery_id, name, brewery_type, place.country, place.state, place.city, point.lat AS latitude, point.lon AS longitude,
       phone, website_url, last_seen
FROM picked
