WITH f AS (SELECT *, CASE WHEN lag(request_time) OVER w IS NULL OR request_time - lag(request_time) OVER w > 300000 THEN 1 ELSE 0 END AS st
  FROM (SELECT DISTINCT seq, visitor, ip, api, param, message, request_time, cost_time FROM request_logs) WINDOW w AS (PARTITION BY visitor ORDER BY request_time, seq)),
s AS (SELECT *, sum(st) OVER (PARTITION BY visitor ORDER BY request_time, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM f)
SELECT visitor, epoch_ms(min(request_time)) AS session_start, epoch_ms(max(request_time) + 300000) AS session_end,
count(*) AS requests, count(DISTINCT api) AS distinct_apis FROM s GROUP BY visitor, sn
