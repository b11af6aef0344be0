SELECT delivery_id, line_no, line AS corrupt_record FROM line_facts WHERE bad_shape OR type_fault
