SELECT delivery_id, actual_name, declared_name, actual_count, declared_count, distinct_keys, malformed_rows,
  CASE WHEN declared_count IS NULL OR declared_count <> actual_count THEN 1
       WHEN declared_name IS NULL OR declared_name <> actual_name THEN 2
       WHEN NOT is_accepted THEN NULL
       WHEN distinct_keys < actual_count THEN 3
       WHEN malformed_rows > 0 THEN 4 ELSE 0 END AS return_code
FROM verdict_inputs
