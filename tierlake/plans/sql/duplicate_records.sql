WITH r AS (SELECT DISTINCT ON (response_id) * FROM feed_pages),
k AS (
  SELECT *, CASE WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'not_json'
                 ELSE lower(json_type(body::JSON)) END AS kind
  FROM r
),
c AS (
  SELECT run_id, page, status, kind,
         CASE WHEN kind = 'array' THEN json_array_length(body::JSON)
              WHEN kind = 'object' THEN len(json_keys(body::JSON)) END AS size,
         body
  FROM k QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY attempt DESC, fetched_at DESC, response_id DESC) = 1
),
e AS (
  SELECT *, (kind IN ('missing', 'not_json') OR (status IS NOT DISTINCT FROM 200 AND kind = 'object' AND size > 0)
             OR (status IS NOT DISTINCT FROM 200 AND kind IN ('varchar', 'bigint', 'ubigint', 'double', 'boolean') AND trim(body) NOT IN ('""', '0', 'false', '0.0'))) AS fails,
            (status IS DISTINCT FROM 200 OR (kind IN ('array', 'object') AND size = 0) OR kind = 'null') AS ends
  FROM c
),
s0 AS (SELECT run_id, arg_min({'page': page, 'status': status, 'fails': fails}, page) AS st FROM e WHERE fails OR ends GROUP BY run_id),
s AS (SELECT run_id, st.page AS stop, st.status AS stop_status, st.fails AS stop_fails FROM s0),
runs AS (
  SELECT DISTINCT e.run_id, s.stop, s.stop_status, s.stop_fails,
         (SELECT count(*) FROM e e2 WHERE e2.run_id = e.run_id AND e2.page < s.stop) AS n_before
  FROM e LEFT JOIN s USING (run_id)
),
cut AS (
  SELECT run_id,
    CASE WHEN stop IS NULL OR stop_fails OR n_before <> stop - 1 THEN 'failed' WHEN stop_status = 200 THEN 'complete' ELSE 'truncated' END AS outcome,
    stop, stop_status
  FROM runs
),
kp AS (SELECT e.* FROM e JOIN cut USING (run_id) WHERE cut.outcome <> 'failed' AND e.page < cut.stop),
rec AS (SELECT run_id, page, json_extract_string(el, '$.id') AS brewery_id FROM (SELECT run_id, page, unnest(from_json(body::JSON, '["JSON"]')) AS el FROM kp))
SELECT run_id, brewery_id, count(*) AS occurrences, list_sort(list(DISTINCT page)) AS pages
FROM rec WHERE brewery_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
