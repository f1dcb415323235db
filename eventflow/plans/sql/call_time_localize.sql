SELECT seq, epoch_ms(call_time) AS event_ts, strftime(epoch_ms(call_time), '%Y-%m-%d %H:%M:%S') AS utc_text,
strftime(epoch_ms(call_time + 28800000), '%Y-%m-%d %H:%M:%S') AS utc8_text FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)
