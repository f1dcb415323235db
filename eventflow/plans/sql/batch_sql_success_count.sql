SELECT sid, count(*) AS sid_count FROM (SELECT DISTINCT seq, sid, call_type FROM call_logs) WHERE call_type = 'success' GROUP BY sid
