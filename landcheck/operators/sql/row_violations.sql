SELECT delivery_id, line_no, 'shape' AS rule, NULL::VARCHAR AS column_name, NULL::VARCHAR AS raw_value
FROM judged_lines WHERE n_fields <> n_columns
UNION ALL
SELECT delivery_id, line_no, rule, name AS column_name, CASE WHEN rule <> 'mandatory' THEN raw END AS raw_value
FROM cells WHERE rule IS NOT NULL
