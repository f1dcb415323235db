WITH q AS (SELECT * FROM (SELECT DISTINCT seq, visitor, ip, api, param, message, request_time, cost_time FROM request_logs) WHERE cost_time > 3000),
n AS (SELECT *, lead(seq, 1) OVER w AS seq2, lead(seq, 2) OVER w AS seq3, lead(request_time, 1) OVER w AS time2,
  lead(request_time, 2) OVER w AS time3, lead(cost_time, 1) OVER w AS cost2, lead(cost_time, 2) OVER w AS cost3 FROM q WINDOW w AS (PARTITION BY api ORDER BY request_time, seq))
SELECT api, seq AS seq1, seq2, seq3, request_time AS time1, time2, time3, cost_time AS cost1, cost2, cost3
FROM n WHERE seq3 IS NOT NULL AND time3 - request_time < 60000
