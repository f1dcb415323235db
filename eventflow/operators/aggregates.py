"""Per-window functions over all rows of a window, for results that built-in aggregates can't express."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

from eventflow.operators.windows import with_window_bounds


def process_windows(df: DataFrame, keys: list[str], ts_col: str, size_s: int,
                    fn: Callable[[tuple, Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], schema: str,
                    slide_s: int | None = None, order: list[str] | None = None) -> DataFrame:
    """Hand all rows of every (keys, window) to ``fn``, sorted by ``order``.

    ``fn`` gets the window as a tuple (the keys, its start and its end) and its rows as an iterator of frames, and gives
    frames of ``schema``. Spark sorts the rows, on disk if need be, and a task holds one frame of them at a time, so a window
    may be larger than a task's memory. ``spark.sql.execution.arrow.maxRecordsPerBatch`` sets the size of a frame.
    """
    window = [*keys, "window_start", "window_end"]
    rows = with_window_bounds(df, ts_col, size_s, slide_s).repartition(*window).sortWithinPartitions(*window, *(order or []))

    def process(key: tuple[Any, ...], batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from fn(key, batches)

    return rows.groupBy(*window).applyInPandas(process, schema)
