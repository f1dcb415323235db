"""Time windows, count windows and per-window top rows.

Time windows are half-open ``[start, end)`` and aligned to the Unix epoch; empty windows emit nothing. A sliding
window of ``size`` every ``slide`` puts a row into ``ceil(size / slide)`` windows (Spark plans this as an
``Expand``). Event time comes from an epoch-millisecond field; processing time is a recorded timestamp column,
so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.functions.timefmt import millis_to_ts
from eventflow.operators.scan import row_numbers


def seconds(n: float) -> str:
    return f"{int(n * 1000)} milliseconds" if n != int(n) else f"{int(n)} seconds"


def time_window(ts: Column, size_s: float, slide_s: float | None = None) -> Column:
    """Spark's window struct for a tumbling (no ``slide_s``) or sliding window, in seconds."""
    if slide_s is None or slide_s == size_s:
        return F.window(ts, seconds(size_s))
    return F.window(ts, seconds(size_s), seconds(slide_s))


def with_event_time(df: DataFrame, ms_col: str, out: str = "ts") -> DataFrame:
    """Add the event-time timestamp of an epoch-millisecond column."""
    return df.withColumn(out, millis_to_ts(F.col(ms_col)))


def with_window_bounds(df: DataFrame, ts_col: str, size_s: float, slide_s: float | None = None) -> DataFrame:
    """One row per (row, window containing it), with ``window_start`` and ``window_end`` columns."""
    w = time_window(F.col(ts_col), size_s, slide_s)
    return (df.withColumn("_ef_w", w)
              .withColumn("window_start", F.col("_ef_w.start"))
              .withColumn("window_end", F.col("_ef_w.end"))
              .drop("_ef_w"))


def top_row(fields: list[str], rank: list[str]) -> Column:
    """Aggregate keeping the row with the largest ``rank`` tuple (later columns break ties), as a struct.

    With ``rank = [value, seq]`` ties on the value go to the later arrival.
    """
    return F.max_by(F.struct(*fields), F.struct(*rank))


def windowed_top(df: DataFrame, keys: list[str], ts_col: str, size_s: float, slide_s: float | None,
                 fields: list[str], rank: list[str]) -> DataFrame:
    """Per key and window, the fields of the top row; columns: keys, window_start, window_end, fields."""
    w = time_window(F.col(ts_col), size_s, slide_s)
    return (df.groupBy(*keys, w.alias("_ef_w"))
              .agg(top_row(fields, rank).alias("_ef_top"))
              .select(*keys, F.col("_ef_w.start").alias("window_start"), F.col("_ef_w.end").alias("window_end"),
                      *[F.col(f"_ef_top.{f}").alias(f) for f in fields]))


def count_windows(df: DataFrame, keys: list[str], order: list[str], size: int, block: Column,
                  distinct_rows: bool = False) -> DataFrame:
    """Cut each key's rows, in ``order``, into consecutive groups of ``size`` rows.

    Adds ``window_no`` (1-based group number). Uses the blocked row numbering, so a hot key is split across
    tasks. Callers aggregate per (keys, window_no) and keep complete groups.
    """
    numbered = row_numbers(df, keys, order, block, name="_ef_rn", distinct_rows=distinct_rows)
    return numbered.withColumn("window_no", F.floor((F.col("_ef_rn") - 1) / F.lit(size)).cast("long") + 1) \
                   .drop("_ef_rn")
