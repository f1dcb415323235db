"""Message-queue sources.

Records have the consumer layout ``key, value, topic, partition, offset, timestamp, timestampType``. With a
Kafka connector on the classpath, ``kafka_records`` reads a topic from its earliest offset (batch or stream);
the same jobs run on record tables or folders of records in that layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F


def kafka_records(spark: SparkSession, bootstrap_servers: str, topic: str, streaming: bool = True,
                  options: dict | None = None) -> DataFrame:
    """A topic's records from the earliest offset (needs the spark-sql-kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """One row per record of ``topic``: redeliveries (same partition and offset) are whole-row copies and
    are collapsed by a hash aggregate."""
    return records.where(F.col("topic") == F.lit(topic)).distinct()


def decode_key_value(records: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text; a null side becomes the four-letter text 'null'."""
    return records.withColumns({
        "key": F.coalesce(F.col("key").cast("string"), F.lit("null")),
        "value": F.coalesce(F.col("value").cast("string"), F.lit("null")),
    })
