WITH c AS (SELECT sid, duration, call_time - call_time % 5000 - k * 5000 AS s FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs), range(0, 2) r(k) WHERE call_type = 'success')
SELECT sid, CAST(sum(duration) AS BIGINT) AS duration_sum, epoch_ms(s) AS window_start, epoch_ms(s + 10000) AS window_end FROM c GROUP BY sid, s
