WITH u AS (SELECT line_id, list_transform(list_filter(string_split(value, ''), lambda ch: ch <> ''), lambda ch: unicode(ch)) AS cps FROM text_lines),
units AS (SELECT line_id, flatten(list_transform(cps, lambda cp: CASE WHEN cp < 65536 THEN [cp]
  ELSE [55296 + ((cp - 65536) >> 10), 56320 + ((cp - 65536) & 1023)] END)) AS us FROM u),
h AS (SELECT line_id, list_reduce(list_prepend(CAST(0 AS BIGINT), list_transform(us, lambda x: CAST(x AS BIGINT))),
  lambda acc, x: (acc * 31 + x) % 4294967296) AS h FROM units)
SELECT line_id, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INTEGER) AS hash FROM h
