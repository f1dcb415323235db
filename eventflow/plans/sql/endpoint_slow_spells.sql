WITH r AS (SELECT DISTINCT seq, api, request_time, cost_time FROM request_logs WHERE cost_time IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN cost_time > 3000 THEN 0 ELSE 1 END) OVER (PARTITION BY api ORDER BY request_time, seq
  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell FROM r)
SELECT api, min(request_time) AS start_ms, max(request_time) AS end_ms, count(*) AS requests, max(cost_time) AS max_cost
FROM n WHERE cost_time > 3000 GROUP BY api, coalesce(spell, 0)
