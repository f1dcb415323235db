SELECT call_type AS route, seq, sid, call_out, call_in, call_type, call_time, duration FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs) WHERE call_type IN ('success', 'fail')
