WITH w AS (SELECT seq, sid, call_time, max(call_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm_before FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs))
SELECT seq, sid, call_time, wm_before, CASE WHEN wm_before IS NULL THEN NULL ELSE greatest(wm_before - call_time, 0) END AS behind_ms FROM w
