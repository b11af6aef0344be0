SELECT j.delivery_id, CAST(j.n_fields AS INTEGER) AS n_fields, count(*) AS lines, CAST(j.n_columns AS INTEGER) AS expected_fields
FROM judged_lines j GROUP BY ALL
