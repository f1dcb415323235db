WITH c AS (SELECT min(seq) AS seq, sid, call_out, call_time FROM call_logs WHERE call_out IS NOT NULL
  GROUP BY sid, call_out, call_in, call_type, call_time, duration),
p AS (SELECT *, lag(sid) OVER (PARTITION BY call_out ORDER BY call_time, seq) AS from_sid FROM c)
SELECT from_sid, sid AS to_sid, count(*) AS moves, count(DISTINCT call_out) AS callers FROM p WHERE from_sid <> sid GROUP BY from_sid, sid
