"""Jobs over message-queue records (``queue_records``, the layout a queue consumer delivers).

A record is identified by (topic, partition, offset); after a consumer restart records are delivered again,
so every job first keeps one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.functions.parsing import parse_call_lines
from eventflow.functions.tokens import lower_token_array
from eventflow.sources.queue import decode_key_value, topic_records
from eventflow.sources.tables import read_table


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_records")


def queue_value_source(spark: SparkSession, data_dir: str, topic: str = "text-lines") -> DataFrame:
    """One topic's record values as UTF-8 text, one row per record (from the earliest offset)."""
    recs = topic_records(_records(spark, data_dir).select("topic", "partition", "offset", "value"), topic)
    return recs.select("partition", "offset", F.col("value").cast("string").alias("value"))


def queue_kv_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's key and value as UTF-8 text; a missing side becomes the text 'null'."""
    recs = _records(spark, data_dir).select("topic", "partition", "offset", "key", "value").distinct()
    return decode_key_value(recs).select("topic", "partition", "offset", "key", "value")


def queue_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and partition: delivered rows, distinct offsets, redeliveries, offset range, gaps and null
    values. Records are first counted per offset (a shuffle spread by offset), then rolled up per partition
    with map-side partial aggregation."""
    per_offset = (_records(spark, data_dir).groupBy("topic", "partition", "offset")
                  .agg(F.count("*").alias("copies"), F.max(F.col("value").isNull()).alias("null_value")))
    agg = (per_offset.groupBy("topic", "partition")
           .agg(F.sum("copies").alias("delivered"), F.count("*").alias("distinct_offsets"),
                F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                F.count_if(F.col("null_value")).alias("null_values")))
    return agg.select("topic", "partition", F.col("delivered").cast("long"), "distinct_offsets",
                      (F.col("delivered") - F.col("distinct_offsets")).cast("long").alias("redelivered"),
                      "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing"),
                      "null_values")


def queue_call_ingest(spark: SparkSession, data_dir: str, topic: str = "station-calls") -> DataFrame:
    """Call-log lines of the calls topic parsed into typed calls with a status; redeliveries dropped."""
    recs = topic_records(_records(spark, data_dir).select("topic", "partition", "offset", "value"), topic)
    lines = recs.select("partition", "offset", F.col("value").cast("string").alias("value"))
    return parse_call_lines(lines, keep=["partition", "offset"])


def queue_word_count_publish(spark: SparkSession, data_dir: str, topic: str = "text-lines") -> DataFrame:
    """Running lower-cased word counts of the text topic, as the compacted topic of updates: key = word,
    value = its final count as text."""
    recs = topic_records(_records(spark, data_dir).select("topic", "partition", "offset", "value"), topic)
    recs = recs.where(F.col("value").isNotNull())
    words = recs.select(F.explode(lower_token_array(F.col("value").cast("string"))).alias("word"))
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    return counts.select(F.col("word").alias("key"), F.col("n").cast("string").alias("value"))
