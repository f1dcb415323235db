WITH w AS (SELECT unnest(list_filter(string_split(lower(value), ' '), lambda x: x <> '')) AS word FROM text_lines)
SELECT word, count(*) AS count FROM w GROUP BY word
