WITH t AS (SELECT line_id, received_at, list_filter(string_split(lower(value), ' '), lambda x: x <> '') AS l FROM text_lines),
o AS (SELECT line_id, received_at, unnest(l) AS token, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos FROM t),
g AS (SELECT token, epoch_us(received_at) AS t, line_id, pos FROM o),
f AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > 10000000 THEN 1 ELSE 0 END AS st FROM g
  WINDOW w AS (PARTITION BY token ORDER BY t, line_id, pos)),
s AS (SELECT *, sum(st) OVER (PARTITION BY token ORDER BY t, line_id, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM f)
SELECT token AS word, make_timestamp(min(t)) AS session_start, make_timestamp(max(t) + 10000000) AS session_end, count(*) AS count
FROM s GROUP BY token, sn
