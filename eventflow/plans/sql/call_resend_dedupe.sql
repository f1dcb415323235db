SELECT min(seq) AS first_seq, sid, call_out, call_in, call_type, call_time, duration,
make_timestamp(epoch_us(arg_min(ingest_ts, seq))) AS first_ingest_ts, count(*) AS copies
FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs) GROUP BY sid, call_out, call_in, call_type, call_time, duration
