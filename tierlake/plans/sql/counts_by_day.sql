WITH chosen AS (
  SELECT run_id, page, status, body, CASE WHEN json_valid(body) THEN CAST(json(body) AS VARCHAR) END AS text
  FROM (SELECT DISTINCT ON (response_id) * FROM feed_pages)
  QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY attempt DESC, fetched_at DESC, response_id DESC) = 1
), pages AS (
  SELECT *, coalesce(status = 200 AND text LIKE '[%' AND text <> '[]', false) AS full_page,
         coalesce(status = 200 AND text IN ('[]', '{}', 'null'), false) AS empty_page,
         row_number() OVER (PARTITION BY run_id ORDER BY page) = page AS gapless
  FROM chosen
), ends AS (
  SELECT run_id, min(page) AS end_page, arg_min(empty_page AND gapless, page) AS complete
  FROM pages WHERE NOT full_page GROUP BY run_id
), runs AS (
  SELECT run_id, feed, logical_date, started_at, end_page FROM fetch_runs JOIN ends USING (run_id) WHERE complete AND end_page > 1
), days AS (
  SELECT CAST(unnest(generate_series(min(logical_date), max(logical_date), INTERVAL 1 DAY)) AS DATE) AS day FROM runs
), shown AS (
  SELECT day, runs.* FROM days JOIN runs ON logical_date <= day
  QUALIFY row_number() OVER (PARTITION BY day, feed ORDER BY logical_date DESC, started_at DESC, run_id DESC) = 1
), records AS (
  SELECT run_id, page, unnest(from_json(text, '["JSON"]')) AS r, generate_subscripts(from_json(text, '["JSON"]'), 1) AS pos
  FROM pages JOIN runs USING (run_id) WHERE page < end_page
), fields AS (
  SELECT run_id, page, pos, r ->> '$.id' AS id, r ->> '$.brewery_type' AS brewery_type,
         r ->> '$.country' AS country, r ->> '$.state' AS state, r ->> '$.city' AS city
  FROM records
), listed AS (
  SELECT day, f.* FROM shown JOIN fields f USING (run_id) WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY logical_date DESC, started_at DESC, run_id DESC, page, pos) = 1
)
SELECT day, brewery_type, nullif(regexp_replace(lower(replace(trim(country, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS country,
       nullif(regexp_replace(lower(replace(trim(state, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS state,
       nullif(regexp_replace(lower(replace(trim(city, ' '), 'İ', 'i' || chr(775))), '[^a-z0-9]+', '_', 'g'), '') AS city, count(*) AS brewery_count
FROM listed GROUP BY ALL
