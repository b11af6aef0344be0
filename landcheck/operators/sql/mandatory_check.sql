SELECT delivery_id, line_no, name AS column_name FROM cells WHERE rule = 'mandatory'
