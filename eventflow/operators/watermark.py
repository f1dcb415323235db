"""Event-time watermarks over a table in arrival order, and the lateness rule of windows.

The bounded-disorder watermark before a delivery is the largest event time among all earlier deliveries (every
key and every type) minus a delay; there is none before the first delivery. With delay 1 ms it is the
ascending-time watermark. In a table this is a global prefix maximum along the arrival order, computed with the
blocked scan, so no task sorts the whole input.

Lateness of a row for a window ``w`` with ``last = end(w) - 1 ms`` and watermark ``wm`` before the row:
``on_time`` if there is no watermark yet or ``wm < last``; ``late`` if ``last <= wm < last + lateness``;
otherwise ``dropped``. A window fires when the watermark reaches its last millisecond, so a row with
``wm >= last`` arrives after its window fired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from eventflow.operators.scan import Running, balanced_blocks, block_of, running_aggregates


def with_watermark_before(df: DataFrame, time_col: str, delay_ms: int, order_col: str = "seq",
                          out: str = "wm_before", block_width: int | None = None,
                          distinct_rows: bool = False) -> DataFrame:
    """Add ``out``: the largest ``time_col`` among rows earlier in ``order_col``, minus ``delay_ms``.

    Blocks are sized from the data unless ``block_width`` is given; ``distinct_rows`` collapses replayed
    copies inside the scan's partitioning.
    """
    block = block_of(order_col, block_width) if block_width else balanced_blocks(df, order_col)
    scanned = running_aggregates(df, [], [order_col], block,
                                 [Running("_ef_prev_max", "max", time_col, inclusive=False)], distinct_rows)
    return scanned.withColumn(out, F.col("_ef_prev_max") - F.lit(delay_ms)).drop("_ef_prev_max")


def lateness(window_end_ms: Column, wm: Column, allowed_lateness_ms: int = 0) -> Column:
    """``on_time`` / ``late`` / ``dropped`` for a row of the window ending at ``window_end_ms``."""
    last = window_end_ms - F.lit(1)
    return (F.when(wm.isNull() | (wm < last), F.lit("on_time"))
             .when(wm < last + F.lit(allowed_lateness_ms), F.lit("late"))
             .otherwise(F.lit("dropped")))


def window_dropped(window_end_ms: Column, wm: Column) -> Column:
    """True when the row reaches its window after the window fired (no allowed lateness)."""
    return wm.isNotNull() & (wm >= window_end_ms - F.lit(1))
