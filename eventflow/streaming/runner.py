"""Running streaming queries to completion and idempotent per-batch table writes.

``BatchTable`` is the sink pattern used for exactly-once results: each micro-batch is written to its own
folder ``batch_id=<n>`` with overwrite, so a batch replayed after a failure rewrites the same folder instead
of adding rows. Readers take, per key, the row of the latest batch (updating results) or all rows (appends).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery


def await_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, however long its input takes; raises the query's error."""
    query.awaitTermination()


def run_batches(query: StreamingQuery, batches: int) -> None:
    """Let a running query complete ``batches`` more micro-batches, then stop it (a deliberate stop)."""
    import time
    start = query.lastProgress["batchId"] if query.lastProgress else -1
    while True:
        p = query.lastProgress
        if p is not None and p["batchId"] - start >= batches:
            break
        if not query.isActive:
            break
        time.sleep(0.2)
    query.stop()


class BatchTable:
    """A table written one micro-batch at a time, idempotently, under ``path``."""

    def __init__(self, path: str, fmt: str = "parquet"):
        self.path = path.rstrip("/")
        self.fmt = fmt

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(self.fmt).save(f"{self.path}/batch_id={batch_id}")

    def read_all(self, spark: SparkSession, schema=None) -> DataFrame:
        r = spark.read.format(self.fmt)
        if schema is not None:
            r = r.schema(schema)
        return r.load(self.path)

    def read_latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """Per key, the row of the latest batch (the final state of an updating result)."""
        rows = self.read_all(spark)
        fields = [c for c in rows.columns if c != "batch_id"]
        return (rows.groupBy(*keys).agg(F.max_by(F.struct(*fields), "batch_id").alias("_last"))
                    .select(*[F.col(f"_last.{c}").alias(c) for c in fields]))


class ChangedGroups:
    """Group values that differ from the last ones emitted.

    An update-mode query gives every group that a micro-batch touched. ``write`` puts those whose ``value`` is new into
    ``changes``, by batch. The latest value of every group is kept in hash buckets: a batch reads and rewrites only the
    buckets of its changed groups, and a small table tells which batch holds each bucket. A batch that is run again reads
    the same earlier values and writes the same files.
    """

    def __init__(self, path: str, keys: list[str], value: str, buckets: int = 256):
        self.changes, self.latest, self.holders = (BatchTable(f"{path}/{name}") for name in ("changes", "latest", "holders"))
        self.keys, self.value, self.buckets = keys, value, buckets

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark, columns = batch.sparkSession, [*self.keys, self.value]
        groups = batch.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets))).persist()
        held = self._held(spark, batch_id)
        before = self._touched(groups, held, batch.select(columns))
        before = before.select(*[F.col(k).alias(f"_{k}") for k in self.keys], F.col(self.value).alias("_before"), F.lit(True).alias("_known"))
        same = F.lit(True)
        for k in self.keys:
            same &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        new = F.col("_known").isNull() | ~F.col(self.value).eqNullSafe(F.col("_before"))
        changed = groups.join(before, same, "left").where(new).select(*batch.columns, "bucket").persist()
        self.changes.write(changed.drop("bucket"), batch_id)
        rewritten = {r["bucket"] for r in changed.select("bucket").distinct().collect()}
        if rewritten:
            rest = self._buckets(spark, {b: held[b] for b in rewritten if b in held}, batch.select(columns))
            ours = changed.select(*[F.col(k).alias(f"_{k}") for k in self.keys])
            kept = rest.join(ours, same, "left_anti").withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)))
            (changed.select(*columns, "bucket").unionByName(kept).hint("rebalance", "bucket").write.mode("overwrite")
                .partitionBy("bucket").parquet(f"{self.latest.path}/batch_id={batch_id}"))
        held |= dict.fromkeys(rewritten, batch_id)
        self.holders.write(spark.createDataFrame([*held.items()], "bucket long, holder long"), batch_id)
        changed.unpersist()
        groups.unpersist()

    def earlier(self, groups: DataFrame, batch_id: int) -> DataFrame:
        """What the batches before ``batch_id`` left for ``groups`` (the keys and the value, as for ``write``), among others of
        the same buckets."""
        bucketed = groups.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)))
        return self._touched(bucketed, self._held(groups.sparkSession, batch_id), groups.select(*self.keys, self.value))

    def _held(self, spark: SparkSession, batch_id: int) -> dict[int, int]:
        if not batch_id:
            return {}
        return dict(spark.read.parquet(f"{self.holders.path}/batch_id={batch_id - 1}").select("bucket", "holder").collect())

    def _touched(self, groups: DataFrame, held: dict[int, int], like: DataFrame) -> DataFrame:
        touched = {r["bucket"] for r in groups.select("bucket").distinct().collect()}
        return self._buckets(groups.sparkSession, {b: held[b] for b in touched if b in held}, like)

    def _buckets(self, spark: SparkSession, holders: dict[int, int], like: DataFrame) -> DataFrame:
        paths = [f"{self.latest.path}/batch_id={holder}/bucket={bucket}" for bucket, holder in holders.items()]
        return spark.read.schema(like.schema).parquet(*paths) if paths else spark.createDataFrame([], like.schema)

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """Every group's value after the last batch."""
        return self.changes.read_latest(spark, self.keys)
