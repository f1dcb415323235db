SELECT sid, call_out, call_in, call_type, CAST(call_time AS VARCHAR) AS call_time, CAST(duration AS VARCHAR) AS duration
FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration FROM call_logs)
WHERE greatest(length(sid), coalesce(length(call_out), 0), coalesce(length(call_in), 0), length(call_type)) <= 255
