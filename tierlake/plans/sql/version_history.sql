WITH chosen AS (
  SELECT * FROM brewery_snapshots
  QUALIFY row_number() OVER (PARTITION BY brewery_id, snapshot_date ORDER BY landed_at DESC, record_id DESC) = 1
),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS idx FROM (SELECT DISTINCT snapshot_date FROM brewery_snapshots)),
x AS (SELECT c.*, d.idx, lag(d.idx) OVER w AS p_idx, lag(name) OVER w AS p_name, lag(brewery_type) OVER w AS p_brewery_type, lag(address_1) OVER w AS p_address_1, lag(city) OVER w AS p_city, lag(state) OVER w AS p_state, lag(country) OVER w AS p_country, lag(postal_code) OVER w AS p_postal_code, lag(phone) OVER w AS p_phone, lag(website_url) OVER w AS p_website_url, lag(latitude) OVER w AS p_latitude, lag(longitude) OVER w AS p_longitude FROM chosen c JOIN d USING (snapshot_date)
      WINDOW w AS (PARTITION BY brewery_id ORDER BY d.idx)),
s AS (SELECT *, sum(CASE WHEN p_idx = idx - 1 AND name IS NOT DISTINCT FROM p_name AND brewery_type IS NOT DISTINCT FROM p_brewery_type AND address_1 IS NOT DISTINCT FROM p_address_1 AND city IS NOT DISTINCT FROM p_city AND state IS NOT DISTINCT FROM p_state AND country IS NOT DISTINCT FROM p_country AND postal_code IS NOT DISTINCT FROM p_postal_code AND phone IS NOT DISTINCT FROM p_phone AND website_url IS NOT DISTINCT FROM p_website_url AND latitude IS NOT DISTINCT FROM p_latitude AND longitude IS NOT DISTINCT FROM p_longitude THEN 0 ELSE 1 END) OVER (PARTITION BY brewery_id ORDER BY idx ROWS UNBOUNDED PRECEDING) AS version FROM x),
v AS (SELECT brewery_id, version, min(snapshot_date) AS valid_from, max(idx) AS last_idx,
             arg_min(name, idx) AS name, arg_min(brewery_type, idx) AS brewery_type, arg_min(phone, idx) AS phone, arg_min(website_url, idx) AS website_url
      FROM s GROUP BY ALL)
SELECT v.brewery_id, CAST(v.version AS INTEGER) AS version, v.valid_from, n.snapshot_date AS valid_to, n.snapshot_date IS NULL AS is_current,
       v.name, v.brewery_type, v.phone, v.website_url
FROM v LEFT JOIN d n ON n.idx = v.last_idx + 1
