WITH q AS (SELECT * FROM (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs) WHERE call_type = 'fail' AND call_in IS NOT NULL),
n AS (SELECT *, lead(seq, 1) OVER w AS seq2, lead(seq, 2) OVER w AS seq3, lead(call_time, 1) OVER w AS time2,
  lead(call_time, 2) OVER w AS time3 FROM q WINDOW w AS (PARTITION BY call_in ORDER BY call_time, seq))
SELECT call_in, seq AS seq1, seq2, seq3, call_time AS time1, time3 FROM n WHERE seq3 IS NOT NULL AND time3 - call_time < 60000
