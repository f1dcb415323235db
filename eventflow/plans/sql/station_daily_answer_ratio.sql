SELECT sid, epoch_ms(call_time - call_time % 86400000) AS day, count(*) AS attempts,
count(*) FILTER (WHERE call_type = 'success') AS answered, count(*) FILTER (WHERE call_type = 'fail') AS failed,
CAST(count(*) FILTER (WHERE call_type = 'success') AS DOUBLE) / count(*) AS answer_ratio,
CAST(avg(duration) FILTER (WHERE call_type = 'success') AS DOUBLE) AS avg_talk_s
FROM (SELECT DISTINCT seq, sid, call_type, call_time, duration FROM call_logs) GROUP BY sid, call_time - call_time % 86400000
