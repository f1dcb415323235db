"""Fixed schemas of the records the jobs handle. Schemas are always passed, never inferred."""

from pyspark.sql import types as T

# The six fields of a call record, in the order of the CSV line format.
CALL_FIELDS = ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]

CALL_RECORD = T.StructType([
    T.StructField("sid", T.StringType()),
    T.StructField("call_out", T.StringType()),
    T.StructField("call_in", T.StringType()),
    T.StructField("call_type", T.StringType()),
    T.StructField("call_time", T.LongType()),
    T.StructField("duration", T.LongType()),
])

CALL_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    *CALL_RECORD.fields,
    T.StructField("ingest_ts", T.TimestampType()),
])

CALL_LOG_LINE = T.StructType([
    T.StructField("offset", T.LongType(), False),
    T.StructField("path", T.StringType()),
    T.StructField("value", T.StringType()),
])

REQUEST_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("visitor", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("api", T.StringType()),
    T.StructField("param", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("request_time", T.LongType()),
    T.StructField("cost_time", T.IntegerType()),
])

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# The record layout a message-queue consumer delivers (the Kafka source's schema).
QUEUE_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

KV_ENTRY = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])

TABLE_SCHEMAS = {
    "call_logs": CALL_LOG,
    "call_log_lines": CALL_LOG_LINE,
    "request_logs": REQUEST_LOG,
    "text_lines": TEXT_LINE,
    "queue_records": QUEUE_RECORD,
    "word_count_store": KV_ENTRY,
}
