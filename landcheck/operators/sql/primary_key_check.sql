SELECT d.delivery_id, coalesce(m.actual_count, 0) AS actual_count, coalesce(m.distinct_keys, 0) AS distinct_keys,
  CASE WHEN coalesce(m.distinct_keys, 0) < coalesce(m.actual_count, 0) THEN 3 ELSE 0 END AS code
FROM deliveries d JOIN accepted a ON a.contract_id = d.contract_id
LEFT JOIN delivery_facts m USING (delivery_id)
