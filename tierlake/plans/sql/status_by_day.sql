WITH r AS (SELECT DISTINCT response_id, run_id, status, fetched_at FROM feed_pages)
SELECT CAST(to_timestamp(floor(epoch_us(fetched_at) / 86400000000) * 86400) AS DATE) AS day, status,
       count(*) AS responses, count(DISTINCT run_id) AS runs
FROM r GROUP BY ALL
