SELECT CAST(NULL AS BLOB) AS key, unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(value, ' '), ' ') END) AS value FROM text_lines
