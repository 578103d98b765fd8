SELECT record_id, brewery_id, brewery_type,
  CASE WHEN lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IS NULL OR lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) = '' THEN 'missing' ELSE 'unknown' END AS reason
FROM brewery_snapshots
WHERE lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IS NULL OR lower(regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) NOT IN (SELECT brewery_type FROM brewery_types)
