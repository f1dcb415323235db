WITH t AS (SELECT line_id, received_at, list_filter(string_split(lower(value), ' '), lambda x: x <> '') AS l FROM text_lines),
o AS (SELECT line_id, received_at, unnest(l) AS token, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos FROM t)
SELECT line_id, pos, token AS word, row_number() OVER (PARTITION BY token ORDER BY line_id, pos) AS running_count FROM o
