WITH o AS (SELECT topic, partition, "offset", count(*) AS copies, bool_or(value IS NULL) AS null_value FROM queue_records GROUP BY topic, partition, "offset")
SELECT topic, partition, CAST(sum(copies) AS BIGINT) AS delivered, count(*) AS distinct_offsets, CAST(sum(copies) - count(*) AS BIGINT) AS redelivered,
min("offset") AS min_offset, max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS missing,
count(*) FILTER (WHERE null_value) AS null_values FROM o GROUP BY topic, partition
