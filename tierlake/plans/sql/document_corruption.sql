SELECT file_id,
  CAST(CASE WHEN NOT json_valid(content) THEN 1
            WHEN json_type(content::JSON) = 'ARRAY' THEN json_array_length(content::JSON)
            WHEN json_type(content::JSON) = 'OBJECT' THEN 1 ELSE 0 END AS BIGINT) AS parsed_rows,
  NOT json_valid(content) AS is_corrupt,
  CASE WHEN NOT json_valid(content) THEN content END AS corrupt_text
FROM bronze_files
