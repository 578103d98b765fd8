SELECT brewery_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(DISTINCT snapshot_date) AS snapshots, count(*) AS records,
       max(snapshot_date) = (SELECT max(snapshot_date) FROM brewery_snapshots) AS still_listed
FROM brewery_snapshots GROUP BY brewery_id
