SELECT v.contract_id, v.feed_id, v.version, v.error IS NULL AS valid, v.error,
       CAST(a.n_columns AS INTEGER) AS n_columns
FROM contract_verdicts v LEFT JOIN accepted a USING (contract_id)
