SELECT seq, sid, (epoch_us(ingest_ts) // 1000) - call_time AS lag_ms,
CASE WHEN (epoch_us(ingest_ts) // 1000) - call_time > 5000 THEN 'stale' ELSE 'fresh' END AS route FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)
