WITH c AS (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs),
w AS (SELECT *, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm FROM c),
s AS (SELECT *, call_time - call_time % 10000 - k * 10000 AS ws FROM w, range(0, 2) r(k) WHERE call_type = 'success' AND call_time - (call_time - call_time % 10000 - k * 10000) < 20000),
kept AS (SELECT * FROM s WHERE wm IS NULL OR wm < ws + 20000 - 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sid, ws ORDER BY duration DESC, seq DESC) AS rn FROM kept)
SELECT sid, epoch_ms(ws) AS window_start, epoch_ms(ws + 20000) AS window_end, seq, call_out, call_in, call_time, duration
FROM ranked WHERE rn = 1
