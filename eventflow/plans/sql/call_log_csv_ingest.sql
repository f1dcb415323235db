WITH parts AS (SELECT "offset", v, string_split(v, ',') AS p FROM (SELECT "offset", value AS v FROM call_log_lines)),
fields AS (SELECT "offset", v, len(p) AS n, regexp_replace(p[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS sid, regexp_replace(p[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS call_out, regexp_replace(p[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS call_in, regexp_replace(p[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS call_type,
  regexp_replace(p[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t, regexp_replace(p[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS d FROM parts),
checked AS (SELECT *, v IS NOT NULL AND n >= 6 AND length(sid) > 0
  AND regexp_full_match(t, '[+-]?[0-9]+') AND TRY_CAST(t AS BIGINT) IS NOT NULL
  AND regexp_full_match(d, '[+-]?[0-9]+') AND TRY_CAST(d AS BIGINT) IS NOT NULL AS ok FROM fields),
parsed AS (SELECT "offset",
  CASE WHEN ok THEN sid END AS sid, CASE WHEN ok THEN call_out END AS call_out, CASE WHEN ok THEN call_in END AS call_in,
  CASE WHEN ok THEN call_type END AS call_type, CASE WHEN ok THEN TRY_CAST(t AS BIGINT) END AS call_time,
  CASE WHEN ok THEN TRY_CAST(d AS BIGINT) END AS duration, CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status FROM checked)
SELECT "offset", sid, call_out, call_in, call_type, call_time, duration, status FROM parsed
