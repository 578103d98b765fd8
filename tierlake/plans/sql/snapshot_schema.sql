SELECT CAST(ordinal_position AS INTEGER) AS position, column_name,
  CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'DATE' THEN 'date' WHEN 'VARCHAR' THEN 'string'
       WHEN 'DOUBLE' THEN 'double' ELSE 'timestamp' END AS data_type,
  true AS nullable
FROM information_schema.columns WHERE table_name = 'brewery_snapshots'
