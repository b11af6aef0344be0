SELECT delivery_id, line_no, CAST(p AS INTEGER) AS position, fields[p] AS value, CAST(len(fields) AS INTEGER) AS n_fields
FROM (SELECT delivery_id, line_no, fields, unnest(range(1, len(fields) + 1)) AS p FROM split_lines)
