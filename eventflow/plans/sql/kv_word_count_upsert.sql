WITH w AS (SELECT unnest(list_filter(string_split(lower(value), ' '), lambda x: x <> '')) AS word FROM text_lines),
c AS (SELECT word AS field, CAST(count(*) AS VARCHAR) AS value FROM w GROUP BY word)
SELECT coalesce(c.field, s.field) AS field, coalesce(c.value, s.value) AS value FROM word_count_store s FULL OUTER JOIN c ON s.field = c.field
