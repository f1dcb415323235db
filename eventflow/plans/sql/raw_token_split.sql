WITH t AS (SELECT line_id, received_at, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END AS l FROM text_lines),
o AS (SELECT line_id, received_at, unnest(l) AS token, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos FROM t)
SELECT line_id, pos, token FROM o
