"""Text-line file sinks for call records, batch or streaming.

A record's line is ``StationLog(sid,call_out,call_in,call_type,call_time,duration)`` with numbers in plain
decimal and a null field written as ``null``. Files are UTF-8 text part files. Spark rolls part files by row
count (``maxRecordsPerFile``) and, on streams, once per trigger; a byte limit is turned into a row bound from a
maximum line length, so no part file exceeds it. Streaming writes require a checkpoint, which makes a restart
resume without duplicating lines (the file sink's commit log).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.schemas import CALL_FIELDS

GIB = 1 << 30
BUCKET_FORMAT = "yyyy-MM-dd--HH"


def record_line(prefix: str = "StationLog", fields: list[str] = CALL_FIELDS) -> Column:
    parts = [F.coalesce(F.col(f).cast("string"), F.lit("null")) for f in fields]
    return F.concat(F.lit(prefix + "("), F.concat_ws(",", *parts), F.lit(")"))


def rows_per_file(max_bytes: int, max_line_bytes: int) -> int:
    """Rows per part file such that a file of lines no longer than ``max_line_bytes`` (plus newline) stays
    within ``max_bytes``."""
    return max(1, max_bytes // (max_line_bytes + 1))


def longest_line(lines: DataFrame) -> int:
    """Bytes of the longest line of a batch; 4 KiB for a stream."""
    return 4096 if lines.isStreaming else lines.agg(F.max(F.octet_length("value"))).first()[0] or 1


def write_call_lines(calls: DataFrame, path: str, max_file_bytes: int = GIB, max_line_bytes: int | None = None,
                     checkpoint: str | None = None, trigger_seconds: int | None = None):
    """Write call records as text lines to rolling part files under ``path`` (batch, or a stream that needs
    ``checkpoint`` and returns its query). A batch measures its longest line for the size bound; a stream can't, and takes
    ``max_line_bytes`` (default 4 KiB)."""
    lines = calls.select(record_line().alias("value"))
    n = rows_per_file(max_file_bytes, max_line_bytes or longest_line(lines))
    if calls.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming file sink requires a checkpoint location")
        w = (lines.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
             .option("maxRecordsPerFile", n))
        if trigger_seconds:
            w = w.trigger(processingTime=f"{trigger_seconds} seconds")
        return w.start()
    lines.write.mode("overwrite").option("maxRecordsPerFile", n).text(path)
    return None


def write_hourly_call_lines(calls: DataFrame, path: str, time_col: str = "ingest_ts", checkpoint: str | None = None,
                            max_file_bytes: int = GIB, max_line_bytes: int | None = None, available_now: bool = False):
    """Write call lines into one folder per UTC hour of ``time_col`` (``bucket=yyyy-MM-dd--HH``)."""
    lines = calls.select(F.date_format(F.col(time_col), BUCKET_FORMAT).alias("bucket"),
                         record_line().alias("value"))
    n = rows_per_file(max_file_bytes, max_line_bytes or longest_line(lines))
    if calls.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming file sink requires a checkpoint location")
        # a few tasks for each hour folder and micro-batch: few files, and no hour waits for one task
        w = (lines.repartition("bucket", F.pmod(F.xxhash64("value"), F.lit(4))).writeStream.format("text").partitionBy("bucket").option("path", path)
             .option("checkpointLocation", checkpoint).option("maxRecordsPerFile", n))
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()
    # rebalance on the bucket: few files per hour folder, while adaptive execution splits a hot hour
    lines.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket") \
         .option("maxRecordsPerFile", n).text(path)
    return None


def read_lines(spark, path: str) -> DataFrame:
    """Read back text lines (with the ``bucket`` column when the folder is bucketed)."""
    return spark.read.text(path)
