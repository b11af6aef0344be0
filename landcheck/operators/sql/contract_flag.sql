SELECT f.delivery_id, f.line_no,
  (SELECT list(c.raw ORDER BY c.position) FROM cells c WHERE c.delivery_id = f.delivery_id AND c.line_no = f.line_no) AS "values",
  CAST(f.bad_shape OR f.any_fault AS INTEGER) AS dirty_flag
FROM line_facts f
