WITH c AS (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs),
w AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM c),
s AS (SELECT *, call_time - call_time % 20000 AS ws FROM w WHERE call_type = 'success'),
r AS (SELECT *, CASE WHEN wm IS NULL OR wm < ws + 20000 - 1 THEN 'on_time' WHEN wm < ws + 20000 - 1 + 20000 THEN 'late'
  ELSE 'dropped' END AS route FROM s)
SELECT seq, sid, epoch_ms(ws) AS window_start, epoch_ms(ws + 20000) AS window_end, route,
  count(*) OVER (PARTITION BY sid, ws ORDER BY seq) AS call_count FROM r WHERE route <> 'dropped'
