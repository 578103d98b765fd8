SELECT snapshot_date, column_name, rows, missing, missing / rows AS missing_share FROM (
SELECT snapshot_date, 'name' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN name IS NULL OR regexp_replace(name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'brewery_type' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN brewery_type IS NULL OR regexp_replace(brewery_type, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'address_1' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN address_1 IS NULL OR regexp_replace(address_1, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'address_2' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN address_2 IS NULL OR regexp_replace(address_2, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'address_3' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN address_3 IS NULL OR regexp_replace(address_3, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'street' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN street IS NULL OR regexp_replace(street, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'city' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN city IS NULL OR regexp_replace(city, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'state_province' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN state_province IS NULL OR regexp_replace(state_province, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'state' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN state IS NULL OR regexp_replace(state, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'postal_code' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN postal_code IS NULL OR regexp_replace(postal_code, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'country' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN country IS NULL OR regexp_replace(country, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'longitude' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN longitude IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'latitude' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'phone' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN phone IS NULL OR regexp_replace(phone, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
UNION ALL SELECT snapshot_date, 'website_url' AS column_name, count(*) AS rows, CAST(sum(CASE WHEN website_url IS NULL OR regexp_replace(website_url, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing FROM brewery_snapshots GROUP BY snapshot_date
)
