SELECT p.delivery_id, p.replaces_delivery_id,
  CAST(coalesce(sum(greatest(n - o, 0)), 0) AS BIGINT) AS added_rows,
  CAST(coalesce(sum(greatest(o - n, 0)), 0) AS BIGINT) AS removed_rows,
  CAST(coalesce(sum(least(n, o)), 0) AS BIGINT) AS kept_rows,
  coalesce(sum(greatest(n - o, 0)), 0) = 0 AND coalesce(sum(greatest(o - n, 0)), 0) = 0 AS identical
FROM resend_pairs p LEFT JOIN resend_counts c USING (delivery_id, replaces_delivery_id)
GROUP BY p.delivery_id, p.replaces_delivery_id
