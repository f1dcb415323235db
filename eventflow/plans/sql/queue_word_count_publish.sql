WITH v AS (SELECT DISTINCT partition, "offset", decode(value) AS value FROM queue_records WHERE topic = 'text-lines' AND value IS NOT NULL),
w AS (SELECT unnest(list_filter(string_split(lower(value), ' '), lambda x: x <> '')) AS word FROM v)
SELECT word AS key, CAST(count(*) AS VARCHAR) AS value FROM w GROUP BY word
