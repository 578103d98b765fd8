WITH r AS (SELECT DISTINCT ON (response_id) * FROM feed_pages WHERE body IS NOT NULL AND json_valid(body) AND json_type(body::JSON) = 'ARRAY'),
x AS (SELECT response_id, run_id, page, unnest(range(json_array_length(body::JSON)::BIGINT)) AS pos, body FROM r)
SELECT response_id, run_id, page, CAST(pos AS INTEGER) AS pos,
       CASE WHEN json_type(json_extract(body, '$[' || pos || ']')) = 'OBJECT' THEN json_extract_string(body, '$[' || pos || '].id') END AS brewery_id
FROM x
