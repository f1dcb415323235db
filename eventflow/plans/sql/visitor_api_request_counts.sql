SELECT visitor, api, count(*) AS requests, count(*) FILTER (WHERE cost_time > 3000) AS slow,
CAST(coalesce(sum(cost_time), 0) AS BIGINT) AS total_cost FROM (SELECT DISTINCT seq, visitor, ip, api, param, message, request_time, cost_time FROM request_logs) GROUP BY visitor, api
