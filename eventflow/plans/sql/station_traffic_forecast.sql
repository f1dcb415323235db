WITH c AS (SELECT DISTINCT seq, sid, call_time // 3600000 - epoch_ms(TIMESTAMP '2026-03-08') // 3600000 AS h,
  epoch_ms(ingest_ts) < epoch_ms(TIMESTAMP '2026-03-08') AS known FROM call_logs),
s AS (SELECT sid, ceil(-min(h) FILTER (known AND h BETWEEN -168 AND -1) / 24) AS days FROM c GROUP BY sid HAVING bool_or(known)),
g AS (SELECT sid, days, unnest(range(24)) AS hour FROM s)
SELECT g.sid, TIMESTAMP '2026-03-08' + to_hours(hour::INT) AS hour_start,
  coalesce(count(*) FILTER (known AND h BETWEEN -168 AND -1 AND (h + 168) % 24 = hour) / days, 0) AS forecast,
  count(*) FILTER (h = hour) AS calls
FROM g JOIN c ON c.sid = g.sid GROUP BY g.sid, days, hour
