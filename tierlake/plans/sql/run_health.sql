SELECT feed, count(*) AS runs,
  CAST(sum(CASE WHEN state = 'success' THEN 1 ELSE 0 END) AS BIGINT) AS success_runs,
  CAST(sum(CASE WHEN state = 'failed' THEN 1 ELSE 0 END) AS BIGINT) AS failed_runs,
  CAST(sum(CASE WHEN state = 'running' THEN 1 ELSE 0 END) AS BIGINT) AS running_runs,
  CAST(sum(CASE WHEN state IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS unknown_runs,
  max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS max_duration_seconds,
  max(CASE WHEN state = 'success' THEN logical_date END) AS last_success_date
FROM fetch_runs GROUP BY feed
