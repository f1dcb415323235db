SELECT strftime(make_timestamp(epoch_us(ingest_ts)), '%Y-%m-%d--%H') AS bucket, 'StationLog(' || coalesce(sid, 'null') || ',' || coalesce(call_out, 'null') || ',' || coalesce(call_in, 'null') || ',' || coalesce(call_type, 'null') || ',' || coalesce(CAST(call_time AS VARCHAR), 'null') || ',' || coalesce(CAST(duration AS VARCHAR), 'null') || ')' AS line FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)
