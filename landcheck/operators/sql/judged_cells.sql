-- Shared definitions: contracts compiled to columns, data lines split into fields,
-- and one judged cell per data line and contract column.  Used as a WITH prefix.
contract_text AS (
  SELECT contract_id, feed_id, version,
         regexp_replace(regexp_replace(body, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS b
  FROM contracts
),
contract_json AS (
  SELECT *,
    CASE WHEN json_valid(b) AND json_type(b::JSON) = 'OBJECT'
              AND coalesce(json_type(b::JSON, '$.columns') = 'ARRAY', false)
              AND coalesce(json_type(b::JSON, '$.primary_keys') = 'ARRAY', false)
         THEN coalesce(list_bool_and(list_transform(json_extract(b::JSON, '$.columns[*]'), lambda e: json_type(e) = 'OBJECT')), true)
              AND coalesce(list_bool_and(list_transform(json_extract(b::JSON, '$.primary_keys[*]'), lambda e: json_type(e) = 'VARCHAR')), true)
         ELSE false END AS json_ok
  FROM contract_text
),
entry_lists AS (
  SELECT contract_id, json_extract(b::JSON, '$.columns[*]') AS l FROM contract_json WHERE json_ok
),
entries AS (
  SELECT contract_id, unnest(l) AS e, unnest(range(1, len(l) + 1)) AS ord FROM entry_lists
),
entry_fields AS (
  SELECT contract_id, ord,
         json_extract_string(e, '$.name') AS name,
         json_extract_string(e, '$.type') AS type,
         json_extract_string(e, '$.format') AS fmt,
         coalesce(TRY_CAST(json_extract(e, '$.mandatory') AS BOOLEAN), false) AS mandatory
  FROM entries
),
kept AS (
  SELECT *, row_number() OVER (PARTITION BY contract_id, name, type, fmt, mandatory ORDER BY ord) AS rep
  FROM entry_fields
),
contract_cols AS (
  SELECT contract_id, name, type, fmt, mandatory,
         row_number() OVER (PARTITION BY contract_id ORDER BY ord) AS position
  FROM kept WHERE rep = 1
),
contract_keys AS (
  SELECT contract_id, json_extract_string(b::JSON, '$.primary_keys[*]') AS pk FROM contract_json WHERE json_ok
),
contract_verdicts AS (
  SELECT c.contract_id, c.feed_id, c.version,
    CASE
      WHEN NOT c.json_ok THEN 'json'
      WHEN EXISTS (SELECT 1 FROM contract_cols x WHERE x.contract_id = c.contract_id
                   GROUP BY x.name HAVING count(*) > 1) THEN 'conflict'
      WHEN EXISTS (SELECT 1 FROM entry_fields x WHERE x.contract_id = c.contract_id
                   AND (x.type IS NULL OR x.type NOT IN ('STRING', 'INTEGER', 'DATE'))) THEN 'type'
      WHEN EXISTS (SELECT 1 FROM entry_fields x WHERE x.contract_id = c.contract_id AND x.type = 'DATE'
                   AND NOT coalesce(regexp_full_match(x.fmt, '(yyyy|dd|d|MM|M|[^\pL])+'), false)) THEN 'format'
      WHEN (SELECT len(k.pk) FROM contract_keys k WHERE k.contract_id = c.contract_id) = 0
        OR EXISTS (SELECT 1 FROM (SELECT unnest(k.pk) AS kn FROM contract_keys k WHERE k.contract_id = c.contract_id) u
                   WHERE u.kn NOT IN (SELECT x.name FROM contract_cols x WHERE x.contract_id = c.contract_id AND x.name IS NOT NULL)) THEN 'key'
    END AS error
  FROM contract_json c
),
accepted AS (
  SELECT v.contract_id, (SELECT count(*) FROM contract_cols x WHERE x.contract_id = v.contract_id) AS n_columns
  FROM contract_verdicts v WHERE v.error IS NULL
),
compiled_cols AS (
  SELECT c.*, k.key_position,
    CASE WHEN c.type = 'DATE' THEN
      list_aggregate(list_transform(regexp_extract_all(c.fmt, '(yyyy|dd|d|MM|M|[^\pL]|\pL+)', 1), lambda t, i:
        CASE
          WHEN t = 'yyyy' THEN '([0-9]{4})'
          WHEN t IN ('dd', 'MM') AND (
                 coalesce(regexp_extract_all(c.fmt, '(yyyy|dd|d|MM|M|[^\pL]|\pL+)', 1)[i - 1] IN ('yyyy', 'dd', 'd', 'MM', 'M'), false)
              OR coalesce(regexp_extract_all(c.fmt, '(yyyy|dd|d|MM|M|[^\pL]|\pL+)', 1)[i + 1] IN ('yyyy', 'dd', 'd', 'MM', 'M'), false))
            THEN '([0-9]{2})'
          WHEN t IN ('dd', 'MM', 'd', 'M') THEN '([0-9]{1,2})'
          ELSE '\Q' || t || '\E'
        END), 'string_agg', '') END AS pattern,
    CASE WHEN c.type = 'DATE' THEN
      list_transform(['yyyy', 'MM', 'dd'], lambda f:
        coalesce(nullif(list_position(list_filter(regexp_extract_all(c.fmt, '(yyyy|dd|d|MM|M|[^\pL]|\pL+)', 1),
                                                  lambda t: t IN ('yyyy', 'dd', 'd', 'MM', 'M')), f), 0),
                 list_position(list_filter(regexp_extract_all(c.fmt, '(yyyy|dd|d|MM|M|[^\pL]|\pL+)', 1),
                                           lambda t: t IN ('yyyy', 'dd', 'd', 'MM', 'M')), CASE f WHEN 'MM' THEN 'M' WHEN 'dd' THEN 'd' ELSE f END)))
    END AS groups
  FROM contract_cols c
  JOIN accepted a USING (contract_id)
  LEFT JOIN (
    SELECT contract_id, unnest(pk) AS name, unnest(range(1, len(pk) + 1)) AS key_position FROM contract_keys
  ) k ON k.contract_id = c.contract_id AND k.name = c.name
),
data_lines AS (
  SELECT delivery_id, line_no, line FROM delivery_lines WHERE line_no > 1 AND line <> ''
),
split_lines AS (
  SELECT delivery_id, line_no, line,
    list_transform(regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*"?)*)', 1), lambda f:
      CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
           THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS fields
  FROM data_lines
),
judged_lines AS (
  SELECT s.delivery_id, s.line_no, s.line, s.fields, len(s.fields) AS n_fields, d.contract_id, a.n_columns
  FROM split_lines s JOIN deliveries d USING (delivery_id) JOIN accepted a ON a.contract_id = d.contract_id
),
raw_cells AS (
  SELECT j.delivery_id, j.line_no, j.n_fields, j.n_columns, c.position, c.name, c.type, c.mandatory, c.key_position,
         c.pattern, c.groups, nullif(j.fields[c.position], '') AS raw
  FROM judged_lines j JOIN compiled_cols c ON c.contract_id = j.contract_id
),
typed_cells AS (
  SELECT *,
    CASE WHEN type = 'INTEGER' AND regexp_full_match(raw, '[+-]?[0-9]+')
              AND TRY_CAST(raw AS HUGEINT) BETWEEN -2147483648 AND 2147483647
         THEN TRY_CAST(raw AS INTEGER) END AS int_value,
    CASE WHEN type = 'DATE' AND regexp_full_match(raw, pattern)
         THEN TRY_CAST(try_strptime(regexp_replace(raw, '^' || pattern || '$',
                CASE WHEN groups[1] > 0 THEN '\' || groups[1] ELSE '1970' END || '-' ||
                CASE WHEN groups[2] > 0 THEN '\' || groups[2] ELSE '1' END || '-' ||
                CASE WHEN groups[3] > 0 THEN '\' || groups[3] ELSE '1' END), '%Y-%m-%d') AS DATE)
    END AS date_value
  FROM raw_cells
),
cells AS (
  SELECT *,
    CASE WHEN n_fields = n_columns THEN
      CASE WHEN mandatory AND raw IS NULL THEN 'mandatory'
           WHEN type = 'INTEGER' AND raw IS NOT NULL AND int_value IS NULL THEN 'integer'
           WHEN type = 'DATE' AND raw IS NOT NULL AND date_value IS NULL THEN 'date' END
    END AS rule,
    CASE WHEN type = 'INTEGER' THEN CAST(int_value AS VARCHAR)
         WHEN type = 'DATE' THEN strftime(date_value, '%Y-%m-%d')
         ELSE raw END AS key_text
  FROM typed_cells
),
line_facts AS (
  SELECT j.delivery_id, j.line_no, j.line, j.n_fields, j.n_columns,
    j.n_fields <> j.n_columns AS bad_shape,
    coalesce(bool_or(c.rule IN ('integer', 'date')), false) AS type_fault,
    coalesce(bool_or(c.rule IS NOT NULL), false) AS any_fault,
    list(c.key_text ORDER BY c.key_position) FILTER (WHERE c.key_position IS NOT NULL) AS key
  FROM judged_lines j LEFT JOIN cells c ON c.delivery_id = j.delivery_id AND c.line_no = j.line_no
  GROUP BY ALL
)
