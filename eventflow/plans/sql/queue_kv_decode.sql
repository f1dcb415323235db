SELECT DISTINCT topic, partition, "offset", coalesce(decode(key), 'null') AS key, coalesce(decode(value), 'null') AS value FROM queue_records
