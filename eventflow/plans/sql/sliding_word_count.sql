WITH w AS (SELECT epoch_us(received_at) AS t, unnest(list_filter(string_split(lower(value), ' '), lambda x: x <> '')) AS word FROM text_lines),
x AS (SELECT t - t % 5000000 - k * 5000000 AS s, word FROM w, range(0, 2) r(k))
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end, word, count(*) AS count FROM x GROUP BY s, word
