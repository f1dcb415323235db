SELECT DISTINCT seq, sid, call_time FROM call_logs
