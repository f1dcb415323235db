"""Keyed processing-time timers: alert when a failure is not followed by another event in time.

Per key, with no timer running, a ``fail`` event at clock ``t`` arms a timer for ``t + timeout``. While it
runs, more fails change nothing; an event of any other type before the deadline cancels it. A timer that is
not cancelled fires at its deadline (it wins an exact tie with an event at that instant); the key then has no
timer. Timers still pending at the end of the input fire.

Batch form:

1. every non-fail event closes the key's current run: a run's number is the count of earlier non-fail events of its key;
2. a fail that comes at least one timeout after every earlier fail of its key always arms a new timer, so it begins a new
   stretch. Stretches don't depend on each other, and only the last of a run meets the closing event. Both numbers are
   running aggregates, blocked for busy keys, so a key with nothing but fails spreads out;
3. a stretch whose fails all lie within one timeout of its first arms a single timer, so its alert (if any) follows by
   aggregation;
4. longer stretches have a fail at least once per timeout throughout, and each timer that fires is followed by the one of
   the next fail. They are cut into parts of ``PART`` timeouts. Each part tells, for the fails near its start that may arm
   its first timer, which timer is the last in it. Timers soon fall in step, so that takes a few rows for each part, and
   from these follows where every part really begins. Then all parts list their alerts side by side. Only fails later than
   all before them in their stretch can arm a timer there after the first, so a clock that steps back does no harm.

Most keys have few events. All of such a key go to one task, where steps 1 to 3 follow on each other without another shuffle.
Only keys with more events than a block holds (``frequent_values``) are numbered over blocks. For these, the numbered events, the
stretches' totals and the fails of long stretches are checkpointed, as several steps read them, and so that a task holds the rows
of one step at a time. Events that neither fail nor follow a fail can't matter and are left out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from eventflow.operators.scan import Running, frequent_values, running_aggregates
from eventflow.session import checkpoint_root

STRETCH = ["k", "run", "stretch"]
#: Timeouts in a part of a long stretch.
PART = 720


def failure_timer_alerts(df: DataFrame, key: str, clock_us: Column, order: str, is_fail: Column,
                         timeout_us: int, block: Column, distinct_rows: bool = False) -> DataFrame:
    """Firings of the failure timer: columns ``key`` and ``alert_us`` (deadline in epoch microseconds).

    ``clock_us`` is the processing-time clock of each event in epoch microseconds; ``order`` the event order
    (unique per key); ``block`` a block expression over ``order`` for the run numbering of busy keys.
    """
    events = df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("k"), F.col(order).alias("o"), clock_us.alias("t"), is_fail.alias("is_fail"), block.alias("block"))
    busy = frequent_values(events, "k")
    fails = stretches_within_keys(events.where(~F.col("k").isin(busy)).drop("block"), timeout_us, distinct_rows).checkpoint()
    single, several = _single_alerts(fails, timeout_us), fails.where(~_one_timer(timeout_us)).select(*STRETCH, "t", "close")
    if busy:
        alerts, long_stretches = _stretches_over_blocks(events.where(F.col("k").isin(busy)), timeout_us, distinct_rows)
        single, several = single.unionByName(alerts), several.unionByName(long_stretches)
    return chained_alerts(several, timeout_us).unionByName(single).select(F.col("k").alias(key), F.col("alert").alias("alert_us"))


def _span() -> dict[str, Column]:
    """Of a stretch: the clock at its first fail, the latest clock of its fails, and when its closing event comes."""
    fail_t = F.when(F.col("is_fail"), F.col("t"))
    return {"first": F.min_by(fail_t, F.when(F.col("is_fail"), F.col("o"))), "last": F.max(fail_t),
            "close": F.max(F.when(~F.col("is_fail"), F.col("t")))}


def _one_timer(timeout_us: int) -> Column:
    return F.col("last") - F.col("first") < F.lit(timeout_us)


def _single_alerts(spans: DataFrame, timeout_us: int) -> DataFrame:
    """Deadlines (k, alert) that pass in the stretches with one timer."""
    deadline = F.col("first") + F.lit(timeout_us)
    return spans.where(_one_timer(timeout_us) & (F.col("close").isNull() | (deadline <= F.col("close")))).select(
        "k", deadline.alias("alert"))


def stretches_within_keys(events: DataFrame, timeout_us: int, distinct_rows: bool) -> DataFrame:
    """The fails that can arm a timer, with their stretch and its span; only the first fail of a stretch with one timer.

    All events of a key are on one task, so they are shuffled once, by key, and every later step finds them in place.
    """
    events = _numbered(events, None, timeout_us, distinct_rows)
    of_stretch = Window.partitionBy(*STRETCH)
    fails = events.withColumns({name: value.over(of_stretch) for name, value in _span().items()}).where(
        F.col("is_fail") & F.col("first").isNotNull())
    first = F.col("highest").isNull()
    return _with_highest(fails, None).where(first | (~_one_timer(timeout_us) & (F.col("t") > F.col("highest")))).select(
        *STRETCH, "t", "first", "last", "close")


def _stretches_over_blocks(events: DataFrame, timeout_us: int, distinct_rows: bool) -> tuple[DataFrame, DataFrame]:
    """For keys too large for one task: the alerts of stretches with one timer, and the fails that can arm one in the others."""
    events = numbered_stretches(events, timeout_us, distinct_rows)
    spans = events.groupBy(*STRETCH).agg(*[value.alias(name) for name, value in _span().items()]).where(
        F.col("first").isNotNull()).checkpoint()
    fails = events.where("is_fail").join(spans.where(~_one_timer(timeout_us)).select(*STRETCH, "close"), STRETCH).checkpoint()
    fails = _with_highest(fails, "block").where(F.col("highest").isNull() | (F.col("t") > F.col("highest")))
    return _single_alerts(spans, timeout_us), fails.select(*STRETCH, "t", "close")


def _with_highest(fails: DataFrame, block: str | None) -> DataFrame:
    """Add ``highest``, the latest clock of the fails before this one in its stretch."""
    return running_aggregates(fails, STRETCH, ["o"], block, [Running("highest", "max", "t", inclusive=False)], repartition=block is not None)


def numbered_stretches(events: DataFrame, timeout_us: int, distinct_rows: bool) -> DataFrame:
    """Add ``run`` and ``stretch``; the event that closes a run has the numbers of the run's last stretch.

    Keeps fails and the events right after one; also the first event of a key in a block, as the one before it lies elsewhere.
    """
    return _numbered(events, "block", timeout_us, distinct_rows).checkpoint()


def _numbered(events: DataFrame, block: str | None, timeout_us: int, distinct_rows: bool) -> DataFrame:
    checkpoint_root(events.sparkSession)
    place = ["k", block] if block else ["k"]
    runs = running_aggregates(
        events, ["k"], ["o"], block,
        [Running("run", "sum", F.when(F.col("is_fail"), 0).otherwise(1), inclusive=False),
         Running("latest_fail", "max", F.when(F.col("is_fail"), F.col("t")), inclusive=False)], distinct_rows)
    begins = F.col("is_fail") & (F.col("t") - F.col("latest_fail") >= F.lit(timeout_us))
    after_fail = F.coalesce(F.lag("is_fail").over(Window.partitionBy(*place).orderBy("o")), F.lit(True))
    return (running_aggregates(runs, ["k"], ["o"], block, [Running("stretch", "sum", F.when(begins, 1).otherwise(0))],
                               repartition=block is not None)
            .withColumn("after_fail", after_fail).where(F.col("is_fail") | F.col("after_fail"))
            .select(*place, "o", "t", "is_fail", F.coalesce("run", F.lit(0)).alias("run"), "stretch"))


def _next_timer(times: np.ndarray, timeout: int) -> np.ndarray:
    """For each fail in ascending ``times``, the fail that arms the next timer if this one arms one; their number if none."""
    return np.searchsorted(times, times + timeout)


def last_timers(times: np.ndarray, timeout: int, until: int) -> tuple[np.ndarray, np.ndarray]:
    """Which timer is the last if a fail arms the first, for all fails up to the first one from ``until`` on.

    Fails in a row with the same answer are one entry: the latest of them, and the last timer's start.
    """
    here = np.arange(len(times))
    last = np.where((after := _next_timer(times, timeout)) < len(times), after, here)
    while not np.array_equal(last, further := last[last]):
        last = further
    last = last[:np.searchsorted(times, until) + 1]
    ends = np.flatnonzero(np.append(last[1:] != last[:-1], True))
    return times[ends], times[last[ends]]


def chained_alerts(fails: DataFrame, timeout_us: int) -> DataFrame:
    """Deadlines (k, alert) of the timers that fire in stretches of fails (``STRETCH``, t, close). In order, the times rise;
    ``close`` is when the stretch's closing event comes, if any, and cancels a last timer that is still pending."""
    width = PART * timeout_us
    parts = fails.withColumn("part", F.floor(F.col("t") / F.lit(width)))

    def ends(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        until, last = last_timers(np.sort(table["t"].to_numpy()), timeout_us, part * width + timeout_us)
        rows = table.select([*STRETCH, "part"]).take(pa.array([0] * len(until)))
        return rows.append_column("until", pa.array(until)).append_column("last", pa.array(last))

    def begin(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("until", "ascending")])
        part, until, last = (table[c].to_numpy() for c in ("part", "until", "last"))
        first, starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])), []
        due = np.iinfo(np.int64).min
        for a, b in zip(first, [*first[1:], len(part)], strict=True):
            starts.append(due)
            if until[b - 1] >= due:  # else no fail of this part arms a timer
                due = int(last[a + np.searchsorted(until[a:b], due)]) + timeout_us
        return table.select([*STRETCH, "part"]).take(pa.array(first)).append_column("due", pa.array(starts, pa.int64())).append_column(
            "final", pa.array([due] * len(first), pa.int64()))

    def alerts(rows: pa.Table, start: pa.Table) -> pa.Table:
        times = np.sort(rows["t"].to_numpy())
        after, at, armed = _next_timer(times, timeout_us), int(np.searchsorted(times, start["due"][0].as_py())), []
        while at < len(times):
            armed.append(at)
            at = int(after[at])
        deadlines, close = times[armed] + timeout_us, rows["close"][0].as_py()
        if close is not None:
            deadlines = deadlines[(deadlines <= close) | (deadlines != start["final"][0].as_py())]
        return pa.table({"k": rows["k"].take(pa.array([0] * len(deadlines), pa.int64())), "alert": pa.array(deadlines, pa.int64())})

    key = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fails.schema if f.name in STRETCH)
    group = [*STRETCH, "part"]
    begins = parts.groupBy(*group).applyInArrow(ends, f"{key}, part long, until long, last long").groupBy(*STRETCH).applyInArrow(
        begin, f"{key}, part long, due long, final long")
    return parts.groupBy(*group).cogroup(begins.groupBy(*group)).applyInArrow(
        alerts, f"k {fails.schema['k'].dataType.simpleString()}, alert long")
