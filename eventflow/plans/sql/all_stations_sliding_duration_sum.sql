WITH c AS (SELECT duration, epoch_us(ingest_ts) AS t FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)),
x AS (SELECT t - t % 3000000 - k * 3000000 AS s, duration FROM c, range(0, 2) r(k) WHERE t - (t - t % 3000000 - k * 3000000) < 5000000)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 5000000) AS window_end, CAST(sum(duration) AS BIGINT) AS duration_sum FROM x GROUP BY s
