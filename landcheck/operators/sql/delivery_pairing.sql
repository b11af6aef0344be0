SELECT d.delivery_id, d.tag_path,
  CASE WHEN d.tag_path IS NULL THEN 'no_tag_given' WHEN m.captures IS NULL THEN 'manifest_missing' ELSE 'paired' END AS status,
  coalesce(m.captures, 0) AS captures
FROM deliveries d LEFT JOIN (SELECT tag_path, count(*) AS captures FROM manifests GROUP BY tag_path) m USING (tag_path)
UNION ALL
SELECT NULL::BIGINT, tag_path, 'orphan_manifest', count(*) FROM manifests
WHERE tag_path NOT IN (SELECT tag_path FROM deliveries WHERE tag_path IS NOT NULL)
GROUP BY tag_path
