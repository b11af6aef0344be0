SELECT d.delivery_id, regexp_extract(d.data_path, '[^/]*$') AS actual_name, m.declared_name,
  CASE WHEN m.declared_name IS NULL OR m.declared_name <> regexp_extract(d.data_path, '[^/]*$') THEN 2 ELSE 0 END AS code
FROM deliveries d LEFT JOIN manifest_declared m ON m.tag_path = d.tag_path
