SELECT tag_path,
  CASE WHEN strpos(first_line, '|') > 0 THEN split_part(first_line, '|', 1) END AS declared_name,
  CASE WHEN strpos(first_line, '|') > 0 AND regexp_full_match(split_part(first_line, '|', 2), '[+-]?[0-9]+')
       THEN TRY_CAST(split_part(first_line, '|', 2) AS BIGINT) END AS declared_count,
  modified_at, captures
FROM (
  SELECT tag_path, regexp_replace(split_part(arg_max(body, modified_at), chr(10), 1), '\r$', '') AS first_line,
         max(modified_at) AS modified_at, count(*) AS captures
  FROM manifests GROUP BY tag_path
)
