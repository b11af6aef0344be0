SELECT d.delivery_id, coalesce(c.n, 0) AS actual_count, m.declared_count,
  CASE WHEN m.declared_count IS NULL OR m.declared_count <> coalesce(c.n, 0) THEN 1 ELSE 0 END AS code
FROM deliveries d
LEFT JOIN (SELECT delivery_id, count(*) AS n FROM data_lines GROUP BY delivery_id) c USING (delivery_id)
LEFT JOIN manifest_declared m ON m.tag_path = d.tag_path
