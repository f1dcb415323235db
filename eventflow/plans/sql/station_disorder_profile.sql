SELECT sid, epoch_ms(call_time - call_time % 3600000) AS hour_start, count(*) AS calls,
count(*) FILTER (WHERE (epoch_us(ingest_ts) // 1000) - call_time > 10000) AS late_calls, count(*) FILTER (WHERE (epoch_us(ingest_ts) // 1000) - call_time < 0) AS ahead_calls,
max((epoch_us(ingest_ts) // 1000) - call_time) AS max_delay_ms FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs) GROUP BY sid, call_time - call_time % 3600000
