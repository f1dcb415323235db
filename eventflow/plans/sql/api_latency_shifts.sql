WITH r AS (SELECT DISTINCT seq, api, request_time // 86400000 AS day, cost_time FROM request_logs WHERE cost_time IS NOT NULL),
d AS (SELECT a.api, a.day, a.n AS requests, b.n AS previous_requests
  FROM (SELECT api, day, count(*) AS n FROM r GROUP BY api, day) a JOIN (SELECT api, day, count(*) AS n FROM r GROUP BY api, day) b
  ON a.api = b.api AND a.day = b.day + 1),
x AS (SELECT d.api, d.day, requests, previous_requests, cost_time, count(*) FILTER (r.day = d.day) AS now, count(*) FILTER (r.day < d.day) AS past
  FROM d JOIN r ON r.api = d.api AND r.day IN (d.day, d.day - 1) GROUP BY ALL),
s AS (SELECT *, sum(past) OVER w / previous_requests - sum(now) OVER w / requests AS moved FROM x WINDOW w AS (PARTITION BY api, day ORDER BY cost_time))
SELECT api, make_timestamp(day * 86400000000) AS day, requests, previous_requests, max(moved) AS slower, max(-moved) AS faster
FROM s GROUP BY api, day, requests, previous_requests
