SELECT d.delivery_id, coalesce(m.malformed_rows, 0) AS malformed_rows,
  CASE WHEN coalesce(m.malformed_rows, 0) > 0 THEN 4 ELSE 0 END AS code
FROM deliveries d JOIN accepted a ON a.contract_id = d.contract_id
LEFT JOIN delivery_facts m USING (delivery_id)
