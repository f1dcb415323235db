"""Longest successful call per station and event-time window on a stream, with the batch jobs' watermark.

As in ``eventflow.streaming.lateness``, each micro-batch computes the watermark before every delivery (the
largest event time of all earlier deliveries minus the delay), carrying the maximum between batches. A
success is dropped from a window whose last millisecond the watermark had reached. Each open window keeps its
current top row (largest duration, ties to the later ``seq``) in a per-batch state table; a window is emitted
once the watermark passes its last millisecond, and ``flush`` emits the windows still open when the input
ends. Emitted plus flushed windows equal ``eventflow.plans.calls.longest_success_call``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.watermark import window_dropped, with_watermark_before
from eventflow.operators.windows import with_window_bounds
from eventflow.schemas import CALL_FIELDS
from eventflow.streaming.runner import BatchTable

TOP_FIELDS = ["seq", "call_out", "call_in", "call_time", "duration"]
STATE_SCHEMA = ("sid string, window_start timestamp, window_end timestamp, seq long, call_out string, "
                "call_in string, call_time long, duration long, max_time long")


def start_longest_stream(spark: SparkSession, calls: DataFrame, output: str, checkpoint: str,
                         delay_ms: int = 10_000, size_s: int = 20, slide_s: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Start the job on call deliveries that arrive in order; see ``longest_process``."""
    w = calls.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        longest_process(spark, output, delay_ms, size_s, slide_s))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def longest_process(spark: SparkSession, output: str, delay_ms: int = 10_000, size_s: int = 20,
                    slide_s: int | None = None) -> Callable[[DataFrame, int], None]:
    """What the job does with each micro-batch: closed windows go to ``output/windows``, state to ``output/state``."""
    windows = BatchTable(f"{output}/windows")
    state_path = f"{output}/state"

    def previous(batch_id: int):
        if batch_id == 0:
            return spark.createDataFrame([], STATE_SCHEMA), None
        st = spark.read.schema(STATE_SCHEMA).parquet(f"{state_path}/batch_id={batch_id - 1}")
        return st, st.agg(F.max("max_time")).first()[0]

    def process(batch: DataFrame, batch_id: int) -> None:
        prev, prev_max = previous(batch_id)
        rows = batch.select("seq", *CALL_FIELDS).persist()
        wm = with_watermark_before(rows, "call_time", delay_ms)
        if prev_max is not None:
            wm = wm.withColumn("wm_before", F.greatest(F.col("wm_before"), F.lit(prev_max - delay_ms)))
        success = (wm.where(F.col("call_type") == "success")
                     .withColumn("ts", F.timestamp_millis("call_time")))
        kept = with_window_bounds(success, "ts", size_s, slide_s).where(
            ~window_dropped(F.unix_millis(F.col("window_end")), F.col("wm_before")))
        cols = ["sid", "window_start", "window_end", *TOP_FIELDS]
        candidates = kept.select(*cols).unionByName(prev.where(F.col("sid").isNotNull()).select(*cols))
        tops = (candidates.groupBy("sid", "window_start", "window_end")
                .agg(F.max_by(F.struct(*TOP_FIELDS), F.struct("duration", "seq")).alias("t"))
                .select("sid", "window_start", "window_end", *[F.col(f"t.{f}").alias(f) for f in TOP_FIELDS]))
        seen = [x for x in (prev_max, rows.agg(F.max("call_time")).first()[0]) if x is not None]
        new_max = max(seen) if seen else None
        if new_max is None:
            closed, open_ = tops.where(F.lit(False)), tops
        else:
            done = F.lit(new_max - delay_ms) >= F.unix_millis(F.col("window_end")) - F.lit(1)
            closed, open_ = tops.where(done), tops.where(~done)
        tops = tops.persist()
        windows.write(closed, batch_id)
        marker = spark.createDataFrame([(None,) * 8 + (new_max,)], STATE_SCHEMA)
        (open_.withColumn("max_time", F.lit(None).cast("long")).unionByName(marker)
              .write.mode("overwrite").parquet(f"{state_path}/batch_id={batch_id}"))
        tops.unpersist()
        rows.unpersist()

    return process


def flush(spark: SparkSession, output: str) -> DataFrame:
    """The windows still open after the last batch (the final flush at the end of the input)."""
    st = spark.read.schema(STATE_SCHEMA.replace("max_time long", "max_time long, batch_id int")) \
              .parquet(f"{output}/state")
    last = st.agg(F.max("batch_id")).first()[0]
    return st.where((F.col("batch_id") == last) & F.col("sid").isNotNull()).drop("max_time", "batch_id")


def results(spark: SparkSession, output: str) -> DataFrame:
    """Windows emitted while running (``emitted`` is ``closed``) and those of the final flush (``flushed``)."""
    closed = BatchTable(f"{output}/windows").read_all(spark).drop("batch_id")
    return (closed.withColumn("emitted", F.lit("closed"))
                  .unionByName(flush(spark, output).withColumn("emitted", F.lit("flushed"))))
