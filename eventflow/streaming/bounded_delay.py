"""Event sequences on a stream that accepts events up to a stated delay and turns later ones away.

An event is too late when its time is more than the delay below the largest time delivered before it, for any key; it goes
to a side output. All others take part in the matches of ``eventflow.operators.patterns``, in order of event time. A match
is emitted once nothing that may still arrive can come before its last event; what is waiting at the end of the input comes
with ``results``. Between micro-batches the job keeps the qualifying events of the last span before that point, in files by
batch, so a batch that runs again reads the same state and writes the same files.

Deliveries must come in arrival order across micro-batches: from ordered offsets, or through
``eventflow.streaming.arrival``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.operators.patterns import sequence_matches
from eventflow.operators.watermark import with_watermark_before
from eventflow.streaming.runner import BatchTable

EVENT = "api string, seq long, request_time long, cost_time int"


def matches_of(events: DataFrame, within_ms: int) -> DataFrame:
    m = sequence_matches(events, "api", "request_time", "seq", F.lit(True), 3, within_ms, ["seq", "request_time", "cost_time"])
    return m.select("api", *[F.col(f"{field}{i}").alias(f"{name}{i}") for field, name in
                             (("seq", "seq"), ("request_time", "time"), ("cost_time", "cost")) for i in (1, 2, 3)])


def start_slow_sequences(spark: SparkSession, requests: DataFrame, output: str, checkpoint: str, slow_ms: int = 3000,
                         within_ms: int = 60_000, delay_ms: int = 600_000) -> StreamingQuery:
    """Start the job on request deliveries that arrive in order, each once; see ``slow_sequence_process``."""
    return (requests.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(slow_sequence_process(spark, output, slow_ms, within_ms, delay_ms)).trigger(availableNow=True).start())


def slow_sequence_process(spark: SparkSession, output: str, slow_ms: int = 3000, within_ms: int = 60_000,
                          delay_ms: int = 600_000) -> Callable[[DataFrame, int], None]:
    """Three requests slower than ``slow_ms`` to one endpoint within ``within_ms``: matches to ``output/matches``, requests
    that are too late to ``output/too_late``."""
    matches, late, waiting = (BatchTable(f"{output}/{name}") for name in ("matches", "too_late", "waiting"))

    def process(batch: DataFrame, batch_id: int) -> None:
        before = (spark.read.parquet(f"{waiting.path}/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], EVENT + ", settled long"))
        settled = before.agg(F.max("settled")).first()[0]
        batch = batch.select("api", "seq", "request_time", "cost_time").persist()
        rows = with_watermark_before(batch, "request_time", delay_ms)
        rows = rows.withColumn("wm_before", F.greatest("wm_before", F.lit(settled).cast("long"))).persist()
        too_late = F.coalesce(F.col("request_time") < F.col("wm_before"), F.lit(False))
        late.write(rows.where(too_late).drop("wm_before"), batch_id)
        newest = rows.agg(F.max("request_time")).first()[0]
        now = max((x for x in (settled, None if newest is None else newest - delay_ms) if x is not None), default=None)
        slow = (rows.where(~too_late & (F.col("cost_time") > slow_ms)).drop("wm_before")
                    .unionByName(before.where(F.col("api").isNotNull()).drop("settled")))
        final = F.col("time3") < F.lit(now).cast("long")
        if settled is not None:
            final &= F.col("time3") >= settled
        matches.write(matches_of(slow, within_ms).where(final), batch_id)
        marker = spark.createDataFrame([(None, None, None, None, now)], EVENT + ", settled long")
        kept = slow if now is None else slow.where(F.col("request_time") > now - within_ms)
        waiting.write(kept.withColumn("settled", F.lit(None).cast("long")).unionByName(marker), batch_id)
        rows.unpersist()
        batch.unpersist()

    return process


def results(spark: SparkSession, output: str, within_ms: int = 60_000) -> DataFrame:
    """The matches emitted while the stream ran and those still waiting when the input ended."""
    state = BatchTable(f"{output}/waiting").read_all(spark)
    last = state.where(F.col("batch_id") == state.agg(F.max("batch_id")).first()[0])
    settled = last.agg(F.max("settled")).first()[0]
    rest = matches_of(last.where(F.col("api").isNotNull()).select("api", "seq", "request_time", "cost_time"), within_ms)
    if settled is not None:
        rest = rest.where(F.col("time3") >= settled)
    return BatchTable(f"{output}/matches").read_all(spark).drop("batch_id").unionByName(rest)
