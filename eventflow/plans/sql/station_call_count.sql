SELECT sid AS id, count(*) AS log_count FROM (SELECT DISTINCT seq, sid FROM call_logs) GROUP BY sid
