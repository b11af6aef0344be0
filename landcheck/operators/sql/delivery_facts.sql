-- Per-delivery figures built on judged_cells.sql; appended to the same WITH list.
manifest_declared AS (
  SELECT tag_path,
    CASE WHEN strpos(first_line, '|') > 0 THEN split_part(first_line, '|', 1) END AS declared_name,
    CASE WHEN strpos(first_line, '|') > 0 AND regexp_full_match(split_part(first_line, '|', 2), '[+-]?[0-9]+')
         THEN TRY_CAST(split_part(first_line, '|', 2) AS BIGINT) END AS declared_count
  FROM (
    SELECT tag_path, regexp_replace(split_part(arg_max(body, modified_at), chr(10), 1), '\r$', '') AS first_line
    FROM manifests GROUP BY tag_path
  )
),
delivery_facts AS (
  SELECT delivery_id, sum(n) AS actual_count, count(*) AS distinct_keys, sum(bad) AS malformed_rows,
         sum(sh) AS short_rows, sum(lo) AS long_rows
  FROM (
    SELECT delivery_id, key, count(*) AS n,
           count(*) FILTER (WHERE bad_shape OR type_fault) AS bad,
           count(*) FILTER (WHERE n_fields < n_columns) AS sh,
           count(*) FILTER (WHERE n_fields > n_columns) AS lo
    FROM line_facts GROUP BY delivery_id, key
  ) GROUP BY delivery_id
),
verdict_inputs AS (
  SELECT d.delivery_id, regexp_extract(d.data_path, '[^/]*$') AS actual_name, m.declared_name,
    coalesce(c.n, 0) AS actual_count, m.declared_count,
    a.contract_id IS NOT NULL AS is_accepted,
    CASE WHEN a.contract_id IS NOT NULL THEN coalesce(f.distinct_keys, 0) END AS distinct_keys,
    CASE WHEN a.contract_id IS NOT NULL THEN coalesce(f.malformed_rows, 0) END AS malformed_rows,
    CASE WHEN a.contract_id IS NOT NULL THEN coalesce(f.short_rows + f.long_rows, 0) END AS shape_rows
  FROM deliveries d
  LEFT JOIN (SELECT delivery_id, count(*) AS n FROM data_lines GROUP BY delivery_id) c USING (delivery_id)
  LEFT JOIN manifest_declared m ON m.tag_path = d.tag_path
  LEFT JOIN accepted a ON a.contract_id = d.contract_id
  LEFT JOIN delivery_facts f ON f.delivery_id = d.delivery_id
),
strict_verdicts AS (
  SELECT delivery_id,
    CASE WHEN declared_count IS NULL OR declared_count <> actual_count THEN 1
         WHEN declared_name IS NULL OR declared_name <> actual_name THEN 2
         WHEN NOT is_accepted THEN NULL
         WHEN distinct_keys < actual_count THEN 3
         WHEN malformed_rows > 0 THEN 4 ELSE 0 END AS return_code
  FROM verdict_inputs
),
resend_pairs AS (
  SELECT delivery_id, replaces_delivery_id FROM deliveries
  WHERE replaces_delivery_id IN (SELECT delivery_id FROM deliveries)
),
resend_counts AS (
  SELECT p.delivery_id, p.replaces_delivery_id, l.line,
         count(*) FILTER (WHERE l.delivery_id = p.delivery_id) AS n,
         count(*) FILTER (WHERE l.delivery_id = p.replaces_delivery_id) AS o
  FROM resend_pairs p JOIN data_lines l ON l.delivery_id = p.delivery_id OR l.delivery_id = p.replaces_delivery_id
  GROUP BY ALL
)
