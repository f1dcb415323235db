WITH c AS (SELECT sid, duration, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 5000000 AS s FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs))
SELECT sid, make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, CAST(sum(duration) AS BIGINT) AS duration_sum FROM c GROUP BY sid, s
