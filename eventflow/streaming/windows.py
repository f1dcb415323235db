"""Windowed word counts on a stream with Spark's built-in streaming aggregation.

Lines carry their processing time (``received_at``); a watermark on it lets Spark close windows and emit
each (window, word) count once, in append mode, and drop the window's state. Tumbling, sliding and session
windows are all built-in (``window`` and ``session_window``); sessions close ``gap`` after a word's last
occurrence. To emit the windows still open when the input ends, append one line with a later time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from eventflow.functions.tokens import lower_token_array
from eventflow.operators.windows import seconds, time_window


def _words(lines: DataFrame, delay_s: float) -> DataFrame:
    return (lines.withWatermark("received_at", seconds(delay_s))
                 .select("received_at", F.explode(lower_token_array(F.col("value"))).alias("word")))


def windowed_word_count_stream(lines: DataFrame, size_s: int, slide_s: int | None = None,
                               delay_s: float = 0) -> DataFrame:
    """(window_start, window_end, word, count) per closed tumbling or sliding window."""
    w = time_window(F.col("received_at"), size_s, slide_s)
    return (_words(lines, delay_s).groupBy(w.alias("w"), "word").agg(F.count("*").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"))


def session_word_count_stream(lines: DataFrame, gap_s: int = 10, delay_s: float = 0) -> DataFrame:
    """(word, session_start, session_end, count) per closed session of each word."""
    s = F.session_window(F.col("received_at"), seconds(gap_s))
    return (_words(lines, delay_s).groupBy("word", s.alias("s")).agg(F.count("*").alias("count"))
            .select("word", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "count"))


def windowed_stream(events: DataFrame, keys: list[str], time_col: str, size_s: int, slide_s: int | None,
                    aggs: list, delay_s: float = 0) -> DataFrame:
    """Any aggregation per (keys, window of ``time_col``) on a stream, emitted once per closed window:
    columns keys, window_start, window_end and the aggregates."""
    w = time_window(F.col(time_col), size_s, slide_s)
    grouped = events.withWatermark(time_col, seconds(delay_s)).groupBy(*keys, w.alias("w")).agg(*aggs)
    values = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          *values)
