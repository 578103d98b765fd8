WITH c AS (SELECT brewery_type AS raw_type, count(*) AS record_count FROM brewery_snapshots GROUP BY ALL)
SELECT raw_type, lower(regexp_replace(raw_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS normalized,
       coalesce(lower(regexp_replace(raw_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN (SELECT brewery_type FROM brewery_types), false) AS is_known, record_count
FROM c
