WITH w AS (SELECT epoch_us(received_at) AS t, unnest(list_filter(string_split(lower(value), ' '), lambda x: x <> '')) AS word FROM text_lines)
SELECT make_timestamp(t - t % 5000000) AS window_start, make_timestamp(t - t % 5000000 + 5000000) AS window_end, word, count(*) AS count
FROM w GROUP BY t - t % 5000000, word
