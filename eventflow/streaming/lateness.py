"""Allowed-lateness windows on a stream, with the per-delivery watermark rule of the batch jobs.

Spark's own watermark moves once per micro-batch, so a built-in windowed aggregate would accept or drop rows
at batch granularity. This job keeps the exact rule (the watermark before each delivery is the largest event
time of all earlier deliveries minus the delay) with micro-batch processing in ``foreachBatch``:

* the largest event time seen so far and the counts of still-open windows are carried from batch to batch in
  a small state table, written per batch id (a replayed batch reads the same previous state and rewrites the
  same files, so restarts neither lose nor double count);
* inside a batch the per-delivery watermark is a blocked prefix maximum over ``seq``, started from the
  carried maximum;
* every success that is on time or late emits its window's updated count; dropped successes go to the side
  output; windows that can no longer change are dropped from the state.

Deliveries must come in arrival order across micro-batches: from ordered offsets, or through
``eventflow.streaming.arrival``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.watermark import lateness, with_watermark_before
from eventflow.schemas import CALL_FIELDS
from eventflow.streaming.runner import BatchTable

COUNT_SCHEMA = "sid string, window_start timestamp, window_end timestamp, call_count long"


def start_lateness_stream(spark: SparkSession, calls: DataFrame, output: str, checkpoint: str,
                          delay_ms: int = 10_000, lateness_ms: int = 20_000, size_s: int = 20,
                          available_now: bool = True) -> StreamingQuery:
    """Start the job on call deliveries that arrive in order; see ``lateness_process``."""
    w = calls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lateness_process(spark, output, delay_ms, lateness_ms, size_s))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def lateness_process(spark: SparkSession, output: str, delay_ms: int = 10_000, lateness_ms: int = 20_000,
                     size_s: int = 20) -> Callable[[DataFrame, int], None]:
    """What the job does with each micro-batch. Writes ``output/counts`` (count updates, one per counted success),
    ``output/dropped`` (side output) and ``output/state``."""
    counts, dropped = BatchTable(f"{output}/counts"), BatchTable(f"{output}/dropped")
    state_path = f"{output}/state"
    size_ms = size_s * 1000

    def previous_state(batch_id: int):
        if batch_id == 0:
            return None, None
        st = spark.read.parquet(f"{state_path}/batch_id={batch_id - 1}")  # a later batch without it must fail, not restart
        return st, st.agg(F.max("max_time")).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        prev, prev_max = previous_state(batch_id)
        success = F.col("call_type") == "success"
        # calls of other types only move the watermark: the scan shuffles no more of them than their time
        rows = batch.select("seq", *[F.col(c) if c == "call_time" else F.when(success, F.col(c)).alias(c) for c in CALL_FIELDS]).persist()
        wm = with_watermark_before(rows, "call_time", delay_ms)
        if prev_max is not None:
            wm = wm.withColumn("wm_before", F.greatest(F.col("wm_before"), F.lit(prev_max - delay_ms)))
        counted = wm.where(success).withColumn("ws", F.col("call_time") - F.pmod(F.col("call_time"), F.lit(size_ms)))
        routed = counted.withColumn("route", lateness(F.col("ws") + F.lit(size_ms), F.col("wm_before"),
                                                      lateness_ms)).persist()
        dropped.write(routed.where(F.col("route") == "dropped").select("seq", *CALL_FIELDS), batch_id)
        kept = routed.where(F.col("route") != "dropped").select("seq", "sid", "ws", "route")
        carried = (prev.where(F.col("sid").isNotNull()).select("sid", "ws", F.col("n").alias("carried"))
                   if prev is not None else spark.createDataFrame([], "sid string, ws long, carried long"))
        w = Window.partitionBy("sid", "ws").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
        updates = (kept.join(carried, ["sid", "ws"], "left")
                       .withColumn("call_count", F.coalesce("carried", F.lit(0)) + F.count(F.lit(1)).over(w)))
        counts.write(updates.select("seq", "sid", F.timestamp_millis("ws").alias("window_start"),
                                    F.timestamp_millis(F.col("ws") + size_ms).alias("window_end"),
                                    "route", "call_count"), batch_id)
        batch_max = rows.agg(F.max("call_time")).first()[0]
        seen = [x for x in (prev_max, batch_max) if x is not None]
        new_max = max(seen) if seen else None
        totals = (kept.groupBy("sid", "ws").agg(F.count(F.lit(1)).alias("added"))
                      .join(carried, ["sid", "ws"], "full_outer")
                      .select("sid", "ws",
                              (F.coalesce("added", F.lit(0)) + F.coalesce("carried", F.lit(0))).alias("n")))
        if new_max is not None:  # a window is final once its last millisecond plus lateness is behind the watermark
            totals = totals.where(F.col("ws") + F.lit(size_ms - 1 + lateness_ms) > F.lit(new_max - delay_ms))
        marker = spark.createDataFrame([(None, None, None, new_max)], "sid string, ws long, n long, max_time long")
        (totals.withColumn("max_time", F.lit(None).cast("long")).unionByName(marker)
               .write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}"))
        routed.unpersist()
        rows.unpersist()

    return process


def final_counts(spark: SparkSession, output: str) -> DataFrame:
    """The last count each window emitted."""
    updates = BatchTable(f"{output}/counts").read_all(spark)
    w = Window.partitionBy("sid", "window_start").orderBy(F.col("batch_id").desc(), F.col("call_count").desc())
    return (updates.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
                   .select("sid", "window_start", "window_end", "call_count"))


def side_output(spark: SparkSession, output: str) -> DataFrame:
    return BatchTable(f"{output}/dropped").read_all(spark).drop("batch_id")
