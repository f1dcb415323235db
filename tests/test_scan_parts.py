"""Ordered scans keep the parts of a shuffle small."""

from pyspark.sql import functions as F

from eventflow.operators.scan import Running, block_of, running_aggregates


def test_parts_are_not_merged(spark):
    """Adaptive execution would merge rows this few into one part, whose sorts and windows all lie in one task's memory."""
    rows = spark.range(4000).select("id", (F.col("id") % 50).alias("k"))
    out = running_aggregates(rows, ["k"], ["id"], block_of("id", 500), [Running("n", "sum", F.lit(1))])
    parts = out.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()
    assert len(parts) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(p.n for p in parts) < 2000
