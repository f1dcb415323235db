"""Session windows per key: rows at most ``gap`` apart (inclusive) belong to one session, which runs from its
first row to its last row plus ``gap``.

Spark's ``session_window`` sorts all rows of a key on one task. Here the rows are shuffled once, by key and block of time,
and sessions are built inside each block. A small table with one row for each key and block then tells which blocks begin
in the middle of a session, and where that one started, however many blocks ago.

The sessions are then ordinary groups (key, session_start), aggregated with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from eventflow.operators.scan import spread, with_blocks


def assign_sessions(df: DataFrame, keys: list[str], time_col: str, order: list[str], gap: int, block: Column,
                    out: str = "session_start", distinct_rows: bool = False) -> DataFrame:
    """Add ``out``: the start time of the session holding the row (same unit as ``time_col``).

    ``order`` breaks ties of equal times and must make (time, order) unique within a key. Keys and times must not be null.
    """
    group, t = [*keys, "_ef_sb"], F.col(time_col)
    rows = spread(with_blocks(df, block, "_ef_sb"), *group)
    if distinct_rows:
        rows = rows.distinct()
    along = Window.partitionBy(*group).orderBy(time_col, *order)
    before = F.lag(time_col).over(along)
    rows = rows.withColumn("_ef_begin", F.when(before.isNull() | (t - before > F.lit(gap)), t))
    rows = rows.withColumn(out, F.max("_ef_begin").over(along.rowsBetween(Window.unboundedPreceding, 0))).drop("_ef_begin")

    earlier = Window.partitionBy(*keys).orderBy("_ef_sb").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(*group).agg(F.min(time_col).alias("_ef_first"), F.max(time_col).alias("_ef_last"),
                                       F.max(out).alias("_ef_latest"))
                  .withColumn("_ef_goes_on", F.coalesce(F.col("_ef_first") - F.max("_ef_last").over(earlier) <= F.lit(gap), F.lit(False))))
    begun = F.when(~F.col("_ef_goes_on") | (F.col("_ef_latest") > F.col("_ef_first")), F.col("_ef_latest"))
    blocks = blocks.withColumn("_ef_begun", begun).withColumn("_ef_open", F.max("_ef_begun").over(earlier))
    edges = blocks.where("_ef_goes_on").select(*group, F.col("_ef_first").alias(out), "_ef_open")
    return (rows.join(edges, [*group, out], "left").withColumn(out, F.coalesce("_ef_open", out))
                .select(*df.columns, out))
