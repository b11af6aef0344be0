SELECT d.contract_id, c.name AS column_name, c.rule, count(*) AS violations,
  count(DISTINCT c.delivery_id) AS deliveries,
  count(DISTINCT CASE WHEN c.rule <> 'mandatory' THEN c.raw END) AS distinct_values
FROM cells c JOIN deliveries d USING (delivery_id) WHERE c.rule IS NOT NULL
GROUP BY ALL
