SELECT delivery_id, key, count(*) AS copies, CAST(min(line_no) AS INTEGER) AS first_line_no,
       count(DISTINCT line) = 1 AS identical
FROM line_facts GROUP BY delivery_id, key HAVING count(*) >= 2
