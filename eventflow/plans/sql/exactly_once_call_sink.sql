SELECT seq, sid, call_out, call_in, call_type, call_time, duration, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)
