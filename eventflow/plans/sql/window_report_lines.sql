WITH t AS (WITH c AS (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs),
w AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM c),
s AS (SELECT *, call_time - call_time % 20000 AS ws FROM w WHERE call_type = 'success'),
kept AS (SELECT * FROM s WHERE wm IS NULL OR wm < ws + 20000 - 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sid, ws ORDER BY duration DESC, seq DESC) AS rn FROM kept)
SELECT sid, epoch_ms(ws) AS window_start, epoch_ms(ws + 20000) AS window_end, seq, call_out, call_in, call_time, duration
FROM ranked WHERE rn = 1),
f AS (SELECT sid, epoch_ms(window_start) AS start_ms, epoch_ms(window_end) AS end_ms, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS start_text,
  strftime(window_end, '%Y-%m-%d %H:%M:%S') AS end_text, seq, duration FROM t)
SELECT *, 'station ' || sid || ' window [' || start_ms || ', ' || end_ms || ') = [' || start_text || ', ' || end_text
  || ') longest success call seq ' || seq || ' lasted ' || duration || ' s' AS report FROM f
