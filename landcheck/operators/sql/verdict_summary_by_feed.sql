SELECT d.feed_id, f.feed_code, d.business_date, count(*) AS deliveries,
  count(*) FILTER (WHERE v.return_code = 0) AS code_0, count(*) FILTER (WHERE v.return_code = 1) AS code_1,
  count(*) FILTER (WHERE v.return_code = 2) AS code_2, count(*) FILTER (WHERE v.return_code = 3) AS code_3,
  count(*) FILTER (WHERE v.return_code = 4) AS code_4, count(*) FILTER (WHERE v.return_code IS NULL) AS unjudged
FROM deliveries d JOIN strict_verdicts v USING (delivery_id) LEFT JOIN feeds f ON f.feed_id = d.feed_id
GROUP BY d.feed_id, f.feed_code, d.business_date
