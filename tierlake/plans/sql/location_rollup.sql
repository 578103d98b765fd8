WITH k AS (SELECT nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country, nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state, nullif(regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS city FROM brewery_snapshots)
SELECT CASE grouping(country, state, city) WHEN 7 THEN 'total' WHEN 3 THEN 'country' WHEN 1 THEN 'state' ELSE 'city' END AS level,
       country, state, city, count(*) AS record_count
FROM k GROUP BY ROLLUP (country, state, city)
