SELECT contract_id, CAST(position AS INTEGER) AS position, name AS column_name, type AS column_type,
       CASE WHEN type = 'DATE' THEN fmt END AS date_format, mandatory,
       CAST(key_position AS INTEGER) AS key_position
FROM compiled_cols
