WITH c AS (SELECT DISTINCT seq, sid, call_type, call_time, call_time + duration * 1000 AS call_end FROM call_logs WHERE call_type = 'success' AND duration > 0),
e AS (SELECT sid, seq, call_time AS t, 1 AS delta FROM c UNION ALL SELECT sid, seq, call_end, -1 FROM c
      UNION ALL SELECT sid, seq, unnest(generate_series(call_time - call_time % 3600000 + 3600000, call_end - 1, 3600000)), 0 FROM c),
r AS (SELECT *, sum(delta) OVER (PARTITION BY sid ORDER BY t, delta, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS in_progress FROM e)
SELECT sid, epoch_ms(t - t % 3600000) AS hour_start, CAST(sum(delta) AS BIGINT) AS starts, CAST(max(in_progress) AS BIGINT) AS peak_in_progress
FROM r WHERE delta >= 0 GROUP BY sid, t - t % 3600000
