SELECT delivery_id, line_no, name AS column_name, raw AS raw_value FROM cells WHERE rule = 'date'
