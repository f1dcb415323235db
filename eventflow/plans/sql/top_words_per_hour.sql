WITH w AS (SELECT epoch_us(received_at) AS t, unnest(list_filter(string_split(lower(value), ' '), lambda x: x <> '')) AS word FROM text_lines),
c AS (SELECT t - t % 3600000000 AS h, word, count(*) AS count FROM w GROUP BY t - t % 3600000000, word),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY count DESC, word ASC) AS rank FROM c)
SELECT make_timestamp(h) AS window_start, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 10
