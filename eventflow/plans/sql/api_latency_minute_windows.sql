SELECT api, epoch_ms(request_time - request_time % 60000) AS minute_start, count(*) AS requests,
count(cost_time) AS timed, CAST(avg(cost_time) AS DOUBLE) AS avg_cost, max(cost_time) AS max_cost,
count(*) FILTER (WHERE cost_time > 3000) AS slow FROM (SELECT DISTINCT seq, visitor, ip, api, param, message, request_time, cost_time FROM request_logs) GROUP BY api, request_time - request_time % 60000
