WITH n AS (SELECT sid, duration, (row_number() OVER (PARTITION BY sid ORDER BY seq) + 1) // 2 AS pair_no FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs))
SELECT sid, CAST(pair_no AS BIGINT) AS pair_no, CAST(avg(duration) AS DOUBLE) AS avg_duration FROM n GROUP BY sid, pair_no HAVING count(*) = 2
