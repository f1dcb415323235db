"""Streaming word counts over text lines: a running count per lower-cased word, restartable from its
checkpoint, written idempotently per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from eventflow.functions.tokens import lower_token_array
from eventflow.schemas import TEXT_LINE
from eventflow.streaming.runner import BatchTable, await_done, run_batches


def line_stream(spark: SparkSession, path: str | None, fmt: str = "parquet", schema=TEXT_LINE,
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """An unbounded stream of text lines from files arriving under ``path`` (replayable: the checkpoint
    records which files each batch read). Other sources pass their settings as ``options``, for example
    ``fmt="kafka"`` with ``subscribe`` and ``kafka.bootstrap.servers`` (then ``path`` is None); a socket
    source is not replayable and suits only tries on one machine."""
    r = spark.readStream.format(fmt)
    if fmt not in ("text", "kafka", "socket", "rate"):
        r = r.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        r = r.option(k, v)
    return r.load(path) if path is not None else r.load()


def running_counts(lines: DataFrame, value_col: str = "value") -> DataFrame:
    words = lines.select(F.explode(lower_token_array(F.col(value_col))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def start_word_count(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the running word count over a stream of lines: updated counts of each batch go to ``output``
    (one folder per batch). Offsets and the count state live in ``checkpoint``; restarting with the same
    checkpoint resumes."""
    table = BatchTable(output)
    counts = running_counts(lines)
    w = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(table.write))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def final_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of every word written by the job."""
    return BatchTable(output).read_latest(spark, ["word"]).select("word", F.col("count").cast("long"))


def word_count_with_restart(spark: SparkSession, source: str, output: str, checkpoint: str,
                            stop_after_batches: int = 2, files_per_batch: int = 1) -> DataFrame:
    """Run the word count a few files per batch, stop it after ``stop_after_batches`` batches, restart it from
    the checkpoint and run to the end; the result equals one uninterrupted run."""
    first = start_word_count(line_stream(spark, source, max_files_per_trigger=files_per_batch), output, checkpoint,
                             available_now=False)
    run_batches(first, stop_after_batches)
    second = start_word_count(line_stream(spark, source, max_files_per_trigger=files_per_batch), output, checkpoint,
                              available_now=True)
    await_done(second)
    return final_counts(spark, output)
