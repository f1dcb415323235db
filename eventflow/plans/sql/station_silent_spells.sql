WITH h AS (SELECT DISTINCT sid, call_time // 3600000 AS h FROM call_logs WHERE epoch_us(ingest_ts) >= call_time * 1000),
feed AS (SELECT max(h) AS last FROM h),
-- every hour a station was known and the feed complete, without those it had calls in; runs share hour minus rank
silent AS (SELECT s.sid, x.h FROM (SELECT sid, min(h) AS a FROM h GROUP BY sid) s, feed, LATERAL (SELECT unnest(range(s.a, feed.last)) AS h) x
  WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.sid = s.sid AND h.h = x.h)),
runs AS (SELECT sid, h, h - row_number() OVER (PARTITION BY sid ORDER BY h) AS run FROM silent)
SELECT sid, epoch_ms(min(h) * 3600000) AS silent_from, epoch_ms((max(h) + 1) * 3600000) AS silent_until, count(*) AS hours,
  max(h) + 1 = any_value(last) AND NOT EXISTS (SELECT 1 FROM h WHERE h.sid = runs.sid AND h.h = (SELECT last FROM feed)) AS still_silent
FROM runs, feed GROUP BY sid, run
