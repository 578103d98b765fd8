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
), latest AS (
  SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY feed ORDER BY logical_date DESC, started_at DESC, run_id DESC) = 1
), records AS (
  SELECT l.*, page, unnest(from_json(text, '["JSON"]')) AS r, generate_subscripts(from_json(text, '["JSON"]'), 1) AS pos
  FROM pages JOIN latest l USING (run_id) WHERE page < end_page
)
SELECT r ->> '$.id' AS brewery_id, feed, run_id, r ->> '$.name' AS name, r ->> '$.brewery_type' AS brewery_type,
       r ->> '$.city' AS city, r ->> '$.state' AS state, r ->> '$.country' AS country,
       TRY_CAST(r ->> '$.latitude' AS DOUBLE) AS latitude, TRY_CAST(r ->> '$.longitude' AS DOUBLE) AS longitude
FROM records WHERE r ->> '$.id' IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r ->> '$.id' ORDER BY logical_date DESC, started_at DESC, run_id DESC, page, pos) = 1
