SELECT seq, api, CAST(coalesce(sum(cost_time) OVER (PARTITION BY api ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS cost_sum FROM (SELECT DISTINCT seq, visitor, ip, api, param, message, request_time, cost_time FROM request_logs)
