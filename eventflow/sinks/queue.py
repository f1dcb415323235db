"""Publishing to a message queue: raw tokens as keyless messages, running counts keyed by word.

``publish`` writes (key, value) rows to a Kafka topic with the spark-sql-kafka connector; a streaming publish
requires a checkpoint. The Kafka sink is at-least-once: after a restart a message may be sent again, so
consumers of keyed updates keep the last value per key (a compacted topic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventflow.functions.tokens import raw_token_array


def token_messages(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One keyless message per raw token (split on U+0020, case and inner empty tokens kept)."""
    tokens = lines.select(F.explode(raw_token_array(F.col(value_col))).alias("token"))
    return tokens.select(F.lit(None).cast("binary").alias("key"), F.col("token").cast("binary").alias("value"))


def keyed_messages(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Messages keyed by ``key_col`` with ``value_col`` as decimal or plain text."""
    return df.select(F.col(key_col).cast("string").cast("binary").alias("key"),
                     F.col(value_col).cast("string").cast("binary").alias("value"))


def publish(messages: DataFrame, topic: str, bootstrap_servers: str, checkpoint: str | None = None,
            output_mode: str = "append"):
    """Send (key, value) messages to ``topic``; a stream needs ``checkpoint`` and returns its query."""
    if messages.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish requires a checkpoint location")
        return (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).outputMode(output_mode).start())
    (messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())
    return None
