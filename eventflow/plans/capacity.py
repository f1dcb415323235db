"""How many channels a station needs, by a replay of its calls."""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.functions.timefmt import millis_to_ts
from eventflow.operators.aggregates import process_windows
from eventflow.schemas import CALL_FIELDS
from eventflow.sources.tables import read_table


def calls_by_channel(frames: Iterator[pd.DataFrame]) -> list[int]:
    """How many calls each channel takes if every call, in order of ``call_time``, gets the free one with the lowest number.

    A station with c channels accepts just the calls that the first c take here, so one pass answers for every c. Only calls
    in progress are held.
    """
    taken, busy, free = [], [], []
    for frame in frames:
        for start, seconds in zip(frame["call_time"].tolist(), frame["duration"].tolist(), strict=True):
            while busy and busy[0][0] <= start:
                heappush(free, heappop(busy)[1])
            if not free:
                free.append(len(taken))
                taken.append(0)
            channel = heappop(free)
            taken[channel] += 1
            heappush(busy, (start + seconds * 1000, channel))
    return taken


def channels_needed(calls: DataFrame, turned_away_pct: int = 2) -> DataFrame:
    """Per station and UTC day, the fewest channels that turn away at most ``turned_away_pct`` percent of its calls, and how
    many they turn away. A call that finds all channels busy is lost and holds none; days start with all channels free."""
    def fewest(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        taken = calls_by_channel(frames)
        total = sum(taken)
        channels, accepted = next((c, n) for c, n in enumerate(accumulate(taken), 1) if 100 * (total - n) <= turned_away_pct * total)
        yield pd.DataFrame({"sid": [key[0]], "day": [key[1]], "calls": [total], "channels": [channels], "turned_away": [total - accepted]})

    return process_windows(calls.withColumn("at", millis_to_ts(F.col("call_time"))), ["sid"], "at", 86_400, fewest,
                           "sid string, day timestamp, calls long, channels int, turned_away long", order=["call_time", "seq"])


def station_channels_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest channels with which each station would have turned away at most 2% of a day's answered calls, for equipping
    stations. A call sent again counts once, at its first arrival; calls of no time or more than a day are left out."""
    calls = (read_table(spark, data_dir, "call_logs").where((F.col("call_type") == "success") & F.col("duration").between(1, 86_400))
             .groupBy(*CALL_FIELDS).agg(F.min("seq").alias("seq")).select("sid", "call_time", "duration", "seq"))
    return channels_needed(calls)
