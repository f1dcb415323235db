WITH p AS (SELECT seq, sid, duration, max(duration) OVER (PARTITION BY sid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs) WHERE call_type = 'success')
SELECT seq, sid, duration AS max_duration FROM p WHERE pm IS NULL OR duration > pm
