SELECT DISTINCT partition, "offset", decode(value) AS value FROM queue_records WHERE topic = 'text-lines'
