WITH w AS (SELECT unnest(list_filter(string_split(lower(value), ' '), lambda x: x <> '')) AS word FROM text_lines),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word HAVING count(*) >= 11)
SELECT word, CAST(unnest(range(1, n // 11 + 1)) AS BIGINT) AS group_no, CAST(11 AS BIGINT) AS word_sum FROM c
