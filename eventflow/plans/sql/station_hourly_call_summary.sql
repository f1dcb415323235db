SELECT sid, epoch_ms(call_time - call_time % 3600000) AS hour_start, count(*) AS calls,
count(*) FILTER (WHERE call_type = 'success') AS success, count(*) FILTER (WHERE call_type = 'busy') AS busy,
count(*) FILTER (WHERE call_type = 'fail') AS fail, count(*) FILTER (WHERE call_type = 'barring') AS barring,
count(*) FILTER (WHERE call_type NOT IN ('success', 'busy', 'fail', 'barring')) AS other,
CAST(coalesce(sum(duration) FILTER (WHERE call_type = 'success'), 0) AS BIGINT) AS success_duration,
max(duration) FILTER (WHERE call_type = 'success') AS max_success_duration
FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs) GROUP BY sid, call_time - call_time % 3600000
