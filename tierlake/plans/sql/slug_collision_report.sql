WITH r AS (SELECT city AS raw, count(*) AS n FROM brewery_snapshots WHERE city IS NOT NULL GROUP BY ALL)
SELECT regexp_replace(lower(replace(trim(raw, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g') AS city_slug, count(*) AS n_raw, list_sort(list(raw)) AS raw_values, CAST(sum(n) AS BIGINT) AS records
FROM r GROUP BY ALL HAVING count(*) >= 2
