WITH c AS (SELECT DISTINCT seq, sid, call_out, call_in, call_type, call_time, duration, ingest_ts FROM call_logs)
SELECT seq, CAST(0 AS INTEGER) AS pos, sid AS value FROM c UNION ALL SELECT seq, 1, call_in FROM c
UNION ALL SELECT seq, 2, call_out FROM c UNION ALL SELECT seq, 3, CAST(call_time AS VARCHAR) FROM c
UNION ALL SELECT seq, 4, call_type FROM c UNION ALL SELECT seq, 5, CAST(duration AS VARCHAR) FROM c
