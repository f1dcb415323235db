WITH n AS (SELECT seq, sid, row_number() OVER (PARTITION BY sid ORDER BY seq) AS k FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs))
SELECT seq, sid AS id, true AS is_insert, CAST(k AS BIGINT) AS log_count FROM n
UNION ALL SELECT seq, sid, false, CAST(k - 1 AS BIGINT) FROM n WHERE k > 1
