SELECT nullif(sid, '') AS sid, nullif(call_out, '') AS call_out, nullif(call_in, '') AS call_in,
nullif(call_type, '') AS call_type, call_time, duration FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs) WHERE duration > 0
