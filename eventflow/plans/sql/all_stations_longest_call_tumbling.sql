WITH c AS (SELECT *, epoch_us(ingest_ts) - epoch_us(ingest_ts) % 5000000 AS s FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)),
r AS (SELECT *, row_number() OVER (PARTITION BY s ORDER BY duration DESC, seq DESC) AS rn FROM c)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, seq, sid, call_out, call_in, call_type, call_time, duration FROM r WHERE rn = 1
