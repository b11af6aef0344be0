SELECT delivery_id, line_no, CAST(bad_shape OR type_fault AS INTEGER) AS dirty_flag FROM line_facts
