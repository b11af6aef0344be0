SELECT delivery_id, min(line_no) AS line_no, arg_min(line, line_no) AS line
FROM line_facts GROUP BY delivery_id, key
