"""The failure timer over callees that do nothing but fail, against its rule row by row. All events are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.operators import timers
from eventflow.operators.scan import balanced_blocks, frequent_values

SECOND = 1_000_000


def by_rule(events: list[tuple[str, int, int, bool]], timeout: int) -> list[tuple[str, int]]:
    fired, pending = [], {}
    for key, _, t, is_fail in sorted(events, key=lambda e: e[1]):
        deadline = pending.get(key)
        if deadline is not None and t >= deadline:
            fired.append((key, deadline))
            deadline = None
        pending[key] = (t + timeout if deadline is None else deadline) if is_fail else None
    return sorted(fired + [(k, d) for k, d in pending.items() if d is not None])


@pytest.mark.parametrize("gap", [0.3, 2, 4.9, 5])
def test_endless_fails(spark, monkeypatch, gap):
    """Parts of a few timeouts, regular and random gaps with ties, and callees whose last timer is cancelled or not."""
    monkeypatch.setattr(timers, "PART", 7)
    rng, events, order = random.Random(int(gap * 10)), [], 0
    for key in ("regular", "random", "ties", "ended", "cut", "back"):
        t = rng.randrange(10**9)
        for _ in range(700):
            events.append((key, order := order + 1, t, True))
            t -= 3 * SECOND if key == "back" and rng.random() < 0.2 else 0  # a clock that steps back
            t += int(gap * SECOND) if key == "regular" else int(rng.uniform(0, gap) * SECOND) if key != "ties" else rng.choice([0, int(gap * SECOND)])
        if key in ("ended", "cut", "back"):
            events.append((key, order := order + 1, t + (9 * SECOND if key == "ended" else 0), False))
            events += [(key, order := order + 1, t + (20 + i) * SECOND, True) for i in range(12)]
    rows = spark.createDataFrame(events, "who string, seq long, t long, fail boolean").repartition(5)
    made = timers.failure_timer_alerts(rows, "who", F.col("t"), "seq", F.col("fail"), 5 * SECOND, balanced_blocks(rows, "seq"))
    assert sorted(map(tuple, made.collect())) == by_rule(events, 5 * SECOND)


def test_busy_and_ordinary_keys(spark):
    """One callee has most events, the others have a few each. Some rows come twice, and some have no callee or no clock."""
    rng, events = random.Random(3), []
    for order in range(6000):
        who = rng.choice(["busy", "busy", f"quiet-{rng.randrange(300)}", None if order % 10 == 0 else "busy"])
        events.append((who, order, order * SECOND // 4 - rng.choice([0, 0, SECOND]), rng.random() < 0.6))
    rows = spark.createDataFrame([*events, *events[::7], ("no clock", 6000, None, True)], "who string, seq long, t long, fail boolean").repartition(5)
    assert frequent_values(rows, "who") == ["busy"]
    made = timers.failure_timer_alerts(rows, "who", F.col("t"), "seq", F.col("fail"), 5 * SECOND, balanced_blocks(rows, "seq"), distinct_rows=True)
    assert sorted(map(tuple, made.collect())) == by_rule([e for e in events if e[0]], 5 * SECOND)


def test_events_of_ordinary_keys_are_shuffled_once(spark):
    rows = spark.range(1000).selectExpr("concat('k', id % 200) as k", "id as o", "id * 1000 as t", "id % 10 = 3 as is_fail")
    plan = timers.stretches_within_keys(rows, 5 * SECOND, True)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_timers_soon_fall_in_step():
    """What a part passes on stays small, however many fails it has."""
    times = np.unique(np.random.default_rng(1).integers(0, 720 * 5 * SECOND, 500_000))
    until, last = timers.last_timers(times, 5 * SECOND, 5 * SECOND)
    assert len(until) == len(last) < 50


def test_only_fails_and_what_follows_them_are_kept(spark):
    """The steps after the numbering must not hold all events: most calls neither fail nor follow a failed one."""
    rows = spark.range(1000).selectExpr("'k' as k", "id as o", "id * 1000 as t", "id % 10 = 3 as is_fail", "id div 500 as block")
    kept = [r.o for r in timers.numbered_stretches(rows, 5 * SECOND, False).orderBy("o").collect()]
    assert kept == [o for o in range(1000) if o % 10 in (3, 4) or o % 500 == 0]
