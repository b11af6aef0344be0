SELECT delivery_id, replaces_delivery_id, CASE WHEN n > o THEN 'added' ELSE 'removed' END AS side, line,
       CAST(abs(n - o) AS BIGINT) AS copies
FROM resend_counts WHERE n <> o
