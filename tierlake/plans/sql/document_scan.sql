WITH d AS (
  SELECT file_id, content, json_valid(content) AS ok FROM bronze_files
), items AS (
  SELECT file_id, unnest(from_json(content::JSON, '["JSON"]')) AS el FROM d WHERE ok AND json_type(content::JSON) = 'ARRAY'
  UNION ALL SELECT file_id, content::JSON FROM d WHERE ok AND json_type(content::JSON) = 'OBJECT'
)
SELECT file_id, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.id') END AS id, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.name') END AS name, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.brewery_type') END AS brewery_type, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.city') END AS city, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.state') END AS state, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.country') END AS country, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.latitude') END AS latitude, CASE WHEN json_type(el) = 'OBJECT' THEN json_extract_string(el, '$.longitude') END AS longitude FROM items
UNION ALL SELECT file_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM d WHERE NOT ok
