WITH c AS (SELECT DISTINCT call_out, sid, call_time AS s, call_time + duration * 1000 AS e FROM call_logs
  WHERE call_type = 'success' AND call_out IS NOT NULL AND duration BETWEEN 1 AND 86400),
t AS (SELECT call_out, s AS t FROM c UNION SELECT call_out, e FROM c),
p AS (SELECT call_out, t, lead(t) OVER (PARTITION BY call_out ORDER BY t) AS u FROM t),
b AS (SELECT p.call_out, t, u FROM p JOIN c ON c.call_out = p.call_out AND s <= t AND e >= u
  GROUP BY p.call_out, t, u HAVING count(DISTINCT sid) >= 2),
n AS (SELECT *, CASE WHEN t = lag(u) OVER (PARTITION BY call_out ORDER BY t) THEN 0 ELSE 1 END AS fresh FROM b),
g AS (SELECT *, sum(fresh) OVER (PARTITION BY call_out ORDER BY t) AS alert FROM n),
a AS (SELECT call_out, min(t) AS t, max(u) AS u FROM g GROUP BY call_out, alert)
SELECT DISTINCT a.call_out, make_timestamp(t * 1000) AS alert_from, make_timestamp(u * 1000) AS alert_until, sid
FROM a JOIN c ON c.call_out = a.call_out AND s < u AND e > t
