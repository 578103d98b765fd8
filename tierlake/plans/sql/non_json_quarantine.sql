WITH r AS (SELECT DISTINCT ON (response_id) * FROM feed_pages),
k AS (SELECT *, CASE WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'not_json' ELSE lower(json_type(body::JSON)) END AS kind FROM r)
SELECT response_id, run_id, attempt, page, status,
       CASE WHEN kind IN ('missing', 'not_json', 'null', 'object') THEN kind ELSE 'scalar' END AS reason
FROM k WHERE kind <> 'array'
