"""Streaming call-log jobs: exactly-once appends, windowed SQL with a checkpoint, continuously updated SQL
aggregates, parsed-line views and hourly file archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.parsing import parse_call_lines
from eventflow.schemas import CALL_FIELDS, CALL_LOG
from eventflow.session import view_name
from eventflow.sinks.files import write_hourly_call_lines
from eventflow.sources.tables import is_directory
from eventflow.streaming.runner import BatchTable, await_done


def call_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    r = spark.readStream.schema(CALL_LOG)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def start_exactly_once_append(calls: DataFrame, target: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Append deliveries to ``target`` once per ``seq``, whatever is replayed: a micro-batch that runs again after a
    failure, a delivery repeated much later, or the whole input under a new checkpoint.

    The target is partitioned by ranges of ``seq``. A batch leaves out what the ranges it touches already hold, so the
    target itself is the record of what was written and no streaming state grows with the input. One stream at a time
    may write to a target."""
    w = (calls.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
         .foreachBatch(lambda batch, _: append_new_calls(batch, target)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


#: Values of ``seq`` in one partition folder of the target.
SEQ_RANGE = 10_000_000


def append_new_calls(batch: DataFrame, target: str) -> None:
    """Append the rows of ``batch`` whose ``seq`` isn't in ``target``, once each."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["seq"]).withColumn("seq_range", F.floor(F.col("seq") / SEQ_RANGE))
    if is_directory(spark, target):
        ranges = [r[0] for r in batch.select(F.floor(F.col("seq") / SEQ_RANGE)).distinct().collect()]
        held = spark.read.schema(new.schema).parquet(target).where(F.col("seq_range").isin(ranges))
        new = new.join(held.select("seq"), "seq", "left_anti")
    new.hint("rebalance", "seq_range").write.mode("append").partitionBy("seq_range").parquet(target)


def read_target(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).drop("seq_range")


def start_windowed_sql(spark: SparkSession, calls: DataFrame, sql: str, keys: list[str], output: str,
                       checkpoint: str, view: str = "station_calls", available_now: bool = True) -> StreamingQuery:
    """Run a grouped SQL query over a streaming view in update mode; each batch's updated groups go to
    ``output`` idempotently, and the state and offsets to ``checkpoint``. ``sql`` names the view ``view``;
    the stream is registered under a name unique to this run, substituted into the query."""
    unique = view_name(view)
    calls.createOrReplaceTempView(unique)
    result = spark.sql(sql.replace(view, unique))
    table = BatchTable(output)
    w = result.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(table.write)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def latest_groups(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    return BatchTable(output).read_latest(spark, keys)


def positive_duration_stream(lines: DataFrame, output: str, checkpoint: str, view: str = "parsed_calls") -> None:
    """Parse a stream of call-log lines, register the ok rows as a view and select ``duration > 0`` by SQL into
    ``output/rows``. Rejected lines don't fail the job; ``output/rejected`` has their number so far after each batch.
    Runs both queries to the end of the input."""
    spark = lines.sparkSession
    parsed, view = parse_call_lines(lines, keep=["offset"]), view_name(view)
    parsed.where(F.col("status") == "ok").select("offset", *CALL_FIELDS).createOrReplaceTempView(view)
    selected = spark.sql(f"SELECT offset, {', '.join(CALL_FIELDS)} FROM {view} WHERE duration > 0")
    rejected = parsed.where(F.col("status") == "rejected").agg(F.count("*").alias("rejected"))
    queries = [df.writeStream.outputMode(mode).option("checkpointLocation", f"{checkpoint}/{name}")
               .foreachBatch(BatchTable(f"{output}/{name}").write).trigger(availableNow=True).start()
               for df, mode, name in ((selected, "append", "rows"), (rejected, "complete", "rejected"))]
    for query in queries:
        await_done(query)


def archive_stream(spark: SparkSession, calls_path: str, output: str, checkpoint: str) -> StreamingQuery:
    """Archive call deliveries as text lines into hourly processing-time folders, with a checkpoint."""
    return write_hourly_call_lines(call_stream(spark, calls_path).dropDuplicates(["seq"]), output,
                                   checkpoint=checkpoint, available_now=True)


def run(query: StreamingQuery) -> None:
    await_done(query)
