WITH r AS (SELECT DISTINCT ON (response_id) * FROM feed_pages)
SELECT response_id, run_id, attempt, page, status,
       CAST(CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY' THEN json_array_length(body::JSON) END AS INTEGER) AS n_records
FROM r
