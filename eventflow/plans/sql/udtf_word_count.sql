WITH w AS (SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS word FROM text_lines)
SELECT word, count(*) AS word_count FROM w GROUP BY word
