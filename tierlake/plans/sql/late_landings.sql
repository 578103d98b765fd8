WITH t AS (SELECT snapshot_date, epoch_us(landed_at) - CAST(snapshot_date - DATE '1970-01-01' AS BIGINT) * 86400000000 AS d FROM brewery_snapshots)
SELECT snapshot_date, count(*) AS records, CAST(sum(CASE WHEN d > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_records,
       max(d) / 3600000000.0 AS max_delay_hours
FROM t GROUP BY ALL
