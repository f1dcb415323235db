SELECT 'call' AS source, seq, sid AS key, duration AS value FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)
UNION ALL SELECT 'request', seq, api, CAST(cost_time AS BIGINT) FROM (SELECT DISTINCT seq, visitor, ip, api, param, message, request_time, cost_time FROM request_logs)
