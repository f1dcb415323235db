WITH c AS (SELECT sid, call_time - call_time % 5000 AS s FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs))
SELECT sid, epoch_ms(s) AS window_start, epoch_ms(s + 5000) AS window_end, count(*) AS count FROM c GROUP BY sid, s
