"""Operators on small inputs built here: golden cases and randomized checks against row-by-row models."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventflow.functions.jvm_hash import jvm_string_hash, register_jvm_hash
from eventflow.functions.parsing import parse_call_lines
from eventflow.operators.changelog import retract_rows
from eventflow.operators.scan import Running, balanced_blocks, block_of, running_aggregates
from eventflow.operators.sessions import assign_sessions
from eventflow.operators.timers import failure_timer_alerts
from eventflow.operators.watermark import lateness, with_watermark_before
from eventflow.operators.windows import count_windows, time_window
from eventflow.plans.calls import longest_success_call
from eventflow.schemas import CALL_LOG


def java_hash(s: str) -> int:
    b = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(b), 2):
        h = (h * 31 + int.from_bytes(b[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= 1 << 31 else h


# ------------------------------------------------------------------ blocked scans

@pytest.mark.parametrize("width", [1, 3, 17, 10_000])
def test_running_aggregates_match_model(spark, width):
    rng = random.Random(width)
    rows = []
    for seq in range(400):
        key = "hot" if rng.random() < 0.4 else f"k{rng.randint(0, 6)}"
        v = None if rng.random() < 0.15 else rng.randint(-50, 50)
        rows.append((seq * 3, key, v))
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    out = running_aggregates(df, ["k"], ["seq"], block_of("seq", width), [
        Running("s", "sum", "v"), Running("c", "count", "v"), Running("m", "max", "v", inclusive=False),
        Running("n", "min", "v")])
    got = {r["seq"]: (r["s"], r["c"], r["m"], r["n"]) for r in out.collect()}
    state = {}
    for seq, k, v in sorted(rows):
        vals = state.setdefault(k, [])
        prior = [x for x in vals if x is not None]
        vals.append(v)
        now = [x for x in vals if x is not None]
        expect = (sum(now) if now else None, len(now), max(prior) if prior else None, min(now) if now else None)
        assert got[seq] == expect, (seq, k)


def test_global_watermark_matches_model(spark):
    rng = random.Random(1)
    rows = [(i, rng.randint(0, 10_000)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq long, t long")
    got = {r["seq"]: r["wm_before"] for r in with_watermark_before(df, "t", 100, block_width=7).collect()}
    best = None
    for seq, t in rows:
        assert got[seq] == (None if best is None else best - 100)
        best = t if best is None else max(best, t)


# ------------------------------------------------------------------ event-time windows and lateness

def _calls(spark, rows):
    """Calls of station s1 from (offset seconds, duration) pairs, in arrival order."""
    base = 1_617_826_000_000
    data = [(i, "s1", "c", "d", "success", base + t * 1000, dur, None) for i, (t, dur) in enumerate(rows)]
    return spark.createDataFrame(data, CALL_LOG)


TRACE = [(650, 0), (630, 0), (635, 21), (640, 32), (645, 34), (660, 0)]


def _windows(df):
    base = 1_617_826_000
    return sorted((int(r["window_start"].timestamp()) - base, (int(r["call_time"]) // 1000) - base, r["duration"])
                  for r in df.collect())


def test_tumbling_watermark_trace(spark):
    out = longest_success_call(_calls(spark, TRACE), 10_000, 20, None, block_width=2)
    assert _windows(out) == [(640, 645, 34), (660, 660, 0)]


def test_sliding_watermark_trace(spark):
    out = longest_success_call(_calls(spark, TRACE), 10_000, 20, 10, block_width=2)
    assert _windows(out) == [(630, 645, 34), (640, 645, 34), (650, 660, 0), (660, 660, 0)]


def test_lateness_rule_edges(spark):
    df = spark.createDataFrame([(None,), (19_998,), (19_999,), (39_998,), (39_999,)], "wm long")
    got = [r["r"] for r in df.select(lateness(F.lit(20_000), F.col("wm"), 20_000).alias("r")).collect()]
    assert got == ["on_time", "on_time", "late", "late", "dropped"]


def test_uneven_sliding_windows(spark):
    df = spark.createDataFrame([(3,), (4,), (5,)], "s int").withColumn("ts", F.timestamp_seconds("s"))
    w = df.select("s", F.explode(F.array(time_window(F.col("ts"), 5, 3))).alias("w"))
    got = sorted((r["s"], int(r["w"]["start"].timestamp())) for r in
                 df.select("s", time_window(F.col("ts"), 5, 3).alias("w")).collect())
    assert got == [(3, 0), (3, 3), (4, 0), (4, 3), (5, 3)]
    assert w.count() == 5


# ------------------------------------------------------------------ sessions, count windows, changelogs

def test_session_gap_is_inclusive(spark):
    df = spark.createDataFrame([("w", 0, 1), ("w", 10, 2), ("w", 21, 3)], "k string, t long, o long")
    s = assign_sessions(df, ["k"], "t", ["o"], 10, block_of("t", 5))
    got = sorted((r["session_start"], r["n"], r["last"]) for r in
                 s.groupBy("session_start").agg(F.count("*").alias("n"), F.max("t").alias("last")).collect())
    assert got == [(0, 2, 10), (21, 1, 21)]


def test_sessions_match_model(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot", "hot", "a", "b"]), rng.randint(0, 400), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, o long")
    got = {r["o"]: r["session_start"] for r in assign_sessions(df, ["k"], "t", ["o"], 7, block_of("t", 13)).collect()}
    by_key = {}
    for k, t, o in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        prev = by_key.get(k)
        start = t if prev is None or t - prev[0] > 7 else prev[1]
        by_key[k] = (t, start)
        assert got[o] == start


def test_count_windows_pairs(spark):
    df = spark.createDataFrame([(1, 1, 3), (1, 2, 5), (1, 3, 7), (1, 4, 4), (1, 5, 2)], "k long, seq long, v long")
    g = count_windows(df, ["k"], ["seq"], 2, block_of("seq", 2))
    out = g.groupBy("k", "window_no").agg(F.count("*").alias("n"), F.avg("v").alias("a")).where("n = 2")
    assert sorted((r["window_no"], r["a"]) for r in out.collect()) == [(1, 4.0), (2, 5.5)]


def test_running_sum_pairs(spark):
    rows = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 4), (3, 7)]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "seq long, k long, v long")
    out = running_aggregates(df, ["k"], ["seq"], block_of("seq", 1), [Running("s", "sum", "v")])
    assert [(r["k"], r["s"]) for r in out.orderBy("seq").collect()] == [(1, 1), (1, 3), (2, 2), (2, 5), (3, 4), (3, 11)]


def test_retract_changelog_law(spark):
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 1), (4, "a", 3)], "seq long, id string, n long")
    rows = sorted((r["seq"], r["is_insert"], r["n"]) for r in retract_rows(df, "n").collect())
    assert rows == [(1, True, 1), (2, False, 1), (2, True, 2), (3, True, 1), (4, False, 2), (4, True, 3)]


# ------------------------------------------------------------------ timers and patterns

def timer_model(events, timeout):
    """Row-by-row model of the failure timer: events are (key, t, is_fail) in order."""
    state, out = {}, []
    for k, t, is_fail in events:
        d = state.get(k)
        if d is not None and t >= d:
            out.append((k, d))
            d = None
        if is_fail:
            if d is None:
                d = t + timeout
        elif d is not None:
            d = None
        state[k] = d
    out += [(k, d) for k, d in state.items() if d is not None]
    return sorted(out)


def _timer(spark, events, timeout, width=2):
    df = spark.createDataFrame([(i, k, t, f) for i, (k, t, f) in enumerate(events)],
                               "o long, k string, t long, f boolean")
    out = failure_timer_alerts(df, "k", F.col("t"), "o", F.col("f"), timeout, block_of("o", width))
    return sorted((r["k"], r["alert_us"]) for r in out.collect())


def test_timer_golden(spark):
    assert _timer(spark, [("x", 0, True), ("x", 3, True), ("x", 6, True)], 5) == [("x", 5), ("x", 11)]
    assert _timer(spark, [("x", 0, True), ("x", 4, False)], 5) == []
    assert _timer(spark, [("x", 0, True), ("x", 5, False)], 5) == [("x", 5)]


def test_timer_matches_model(spark):
    rng = random.Random(9)
    t, events = 0, []
    for _ in range(500):
        t += rng.choice([0, 1, 1, 2, 3, 7])
        events.append((rng.choice(["hot", "hot", "hot", "a", "b", "c"]), t, rng.random() < 0.6))
    assert _timer(spark, events, 5, width=11) == timer_model(events, 5)


def sequence_model(rows, n, within):
    by_key, out = {}, []
    for k, t, o, ok in rows:
        if ok:
            by_key.setdefault(k, []).append((t, o))
    for k, xs in by_key.items():
        xs.sort()
        for i in range(len(xs) - n + 1):
            if xs[i + n - 1][0] - xs[i][0] < within:
                out.append((k, *[xs[i + j][1] for j in range(n)]))
    return sorted(out)


def test_a_callee_with_only_fails_is_split(spark):
    from eventflow.operators.timers import numbered_stretches
    rows = [("x", i, i * 7, True, i // 50) for i in range(200)]
    df = spark.createDataFrame(rows, "k string, o long, t long, is_fail boolean, block long")
    assert numbered_stretches(df, 5, False).select("run", "stretch").distinct().count() == 200


def test_timer_with_a_clock_that_steps_back(spark):
    rng = random.Random(4)
    events = [(rng.choice(["hot", "hot", "a"]), i + rng.choice([0, 0, -6, 9]), rng.random() < 0.8) for i in range(600)]
    assert _timer(spark, events, 5, width=13) == timer_model(events, 5)


# ------------------------------------------------------------------ scalar functions

HASH_CASES = ["", "hello", "polygenelubricants", "基站", "😀", "a\tb", "é"]


def test_jvm_hash_values(spark):
    df = spark.createDataFrame([(s,) for s in HASH_CASES] + [(None,)], "s string")
    got = [r["h"] for r in df.select(jvm_string_hash("s").alias("h")).collect()]
    assert got == [java_hash(s) for s in HASH_CASES] + [None]
    assert got[:5] == [0, 99162322, -2147483648, 729631, 1772899]


def test_jvm_hash_registered_for_sql(spark):
    name = register_jvm_hash(spark)
    assert spark.sql(f"SELECT {name}('hello') AS h").first()["h"] == 99162322
    assert spark.range(1).select(F.call_function(name, F.lit("hello"))).first()[0] == 99162322


# Made-up call-log lines for the test, dirty in the ways raw feeds are.
PARSE_CASES = [
    ("s1,a,b,success,1000,5", ("s1", "a", "b", "success", 1000, 5)),
    (" s1 ,\ta , b,busy ,  1000\t, 0\r", ("s1", "a", "b", "busy", 1000, 0)),
    ("﻿s1,a,b,fail,1000,0", ("﻿s1", "a", "b", "fail", 1000, 0)),
    ("s1,a,b,fail,1000,-3", ("s1", "a", "b", "fail", 1000, -3)),
    ("s1,a,b,fail,+1000,+3", ("s1", "a", "b", "fail", 1000, 3)),
    ("s1,a,b,fail,1000,3,extra", ("s1", "a", "b", "fail", 1000, 3)),
    ("s1,,,fail,1000,3", ("s1", "", "", "fail", 1000, 3)),
    ("s1,a,b,fail,1000,0s", None),
    ("s1,a,b,fail,2026-03-02 10:00:00,3", None),
    ("s1,a,b,fail,1000", None),
    ("s1,a,b,fail,1000,", None),
    (" ,a,b,fail,1000,3", None),
    ("sid,call_out,call_in,call_type,call_time,duration", None),
    ("", None),
    ("s1,a,b,fail,99999999999999999999,3", None),
    (None, None),
]


def test_call_line_parser(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PARSE_CASES)], "offset long, value string")
    got = {r["offset"]: r for r in parse_call_lines(df, keep=["offset"]).collect()}
    for i, (_, want) in enumerate(PARSE_CASES):
        r = got[i]
        if want is None:
            assert r["status"] == "rejected" and r["sid"] is None and r["duration"] is None, PARSE_CASES[i]
        else:
            assert r["status"] == "ok" and tuple(r[c] for c in
                                                 ["sid", "call_out", "call_in", "call_type", "call_time",
                                                  "duration"]) == want, PARSE_CASES[i]


def test_process_windows_gives_rows_in_order_and_in_parts(spark):
    from eventflow.operators.aggregates import process_windows
    df = spark.range(5000).select("id", F.lit("s").alias("sid"), (F.col("id") * 7 % 5000).alias("place"),
                                  F.timestamp_seconds(F.col("id") % 2 * 10).alias("ts")).repartition(5)

    def check(key, frames):
        parts = [f["place"].tolist() for f in frames]
        places = [p for part in parts for p in part]
        yield pd.DataFrame({"n": [len(places)], "most": [max(map(len, parts))], "sorted": [places == sorted(places)]})

    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 100)
    try:
        got = process_windows(df, ["sid"], "ts", 10, check, "n long, most long, sorted boolean", order=["place"]).collect()
    finally:
        spark.conf.set(size, before)
    assert [tuple(r) for r in got] == [(2500, 100, True)] * 2


def test_process_windows_sums_duration(spark):
    from eventflow.operators.aggregates import process_windows
    df = spark.createDataFrame([("s", 1, 3), ("s", 4, 5), ("s", 6, 7), ("t", 2, 1)], "sid string, t long, d long")
    df = df.withColumn("ts", F.timestamp_seconds("t"))

    def total(key, frames):
        yield pd.DataFrame({"sid": [key[0]], "window_start": [key[1]], "duration_sum": [sum(int(f["d"].sum()) for f in frames)]})

    out = process_windows(df, ["sid"], "ts", 5, total, "sid string, window_start timestamp, duration_sum long")
    got = sorted((r["sid"], int(r["window_start"].timestamp()), r["duration_sum"]) for r in out.collect())
    assert got == [("s", 0, 8), ("s", 5, 7), ("t", 0, 1)]


def test_blocks_stay_balanced_with_an_outlier(spark):
    df = spark.range(10_000_000, 10_050_000).union(spark.range(1)).union(spark.createDataFrame([(1 << 50,)], "id long"))
    rows = df.withColumn("b", balanced_blocks(df, "id", 16)).groupBy("b").agg({"id": "min", "*": "count"}).orderBy("b").collect()
    assert len(rows) >= 15 and max(r["count(1)"] for r in rows) < 2 * 50_000 / 16
    assert [r["min(id)"] for r in rows] == sorted(r["min(id)"] for r in rows)


def test_failure_timer_starts_at_the_first_fail_in_order(spark):
    from eventflow.operators.timers import failure_timer_alerts
    df = spark.createDataFrame([("a", 1, 10), ("a", 2, 8)], "k string, o long, t long")
    got = failure_timer_alerts(df, "k", F.col("t"), "o", F.lit(True), 5, F.lit(0).cast("long"))
    assert [r.alert_us for r in got.collect()] == [15]


def test_small_groups_of_callers_are_counted_exactly(spark, tmp_path):
    from eventflow.plans.calls import approx_distinct_callers_per_station
    rows = [(i, f"s{i % 300}", str(i), "x", "success", 0, 1) for i in range(3000)]
    calls = spark.createDataFrame(rows, "seq long, sid string, call_out string, call_in string, call_type string, call_time long, duration long")
    calls.withColumn("ingest_ts", F.timestamp_millis(F.lit(0))).write.parquet(f"{tmp_path}/call_logs.parquet")
    assert {round(r.distinct_callers_est) for r in approx_distinct_callers_per_station(spark, str(tmp_path)).collect()} == {10}


def test_long_call_lines_are_written(spark, tmp_path):
    from eventflow.sinks.files import read_lines, write_call_lines
    calls = spark.createDataFrame([("s" * 10_000, "1", "2", "fail", 0, 0)] * 5,
                                  "sid string, call_out string, call_in string, call_type string, call_time long, duration long")
    write_call_lines(calls.coalesce(1), f"{tmp_path}/out", max_file_bytes=25_000)
    assert read_lines(spark, f"{tmp_path}/out").count() == 5
    assert max(f.stat().st_size for f in (tmp_path / "out").glob("part-*")) <= 25_000


def test_sessions_run_over_any_number_of_blocks(spark):
    from eventflow.operators.sessions import assign_sessions
    rng = random.Random(8)
    rows = [("long", t, t) for t in range(0, 60, 4)] + [(rng.choice("ab"), rng.randint(0, 400), 1000 + i) for i in range(150)]
    want, last = {}, {}
    for k, t, o in sorted(rows):
        begun, before = last.get(k, (t, t))
        last[k] = (begun if t - before <= 5 else t, t)
        want[k, t, o] = last[k][0]
    df = spark.createDataFrame(rows + rows[::3], "k string, t long, o long")  # some rows are delivered twice
    for width in (3, 10, 1000):
        got = assign_sessions(df, ["k"], "t", ["o"], 5, block_of("t", width), distinct_rows=True).collect()
        assert len(got) == len(rows) and {(r.k, r.t, r.o): r.session_start for r in got} == want


@pytest.mark.parametrize("values", ["if(id % 50 = 0, 0, 1700000000000 + id * 37)", "if(id % 2 = 0, id, 9000000000000000 + id)",
                                    "cast(exp(id / 3000) as long)"])
def test_blocks_hold_about_equal_rows_however_values_are_spread(spark, values):
    """A few far-off values, two ranges far apart, and values that grow ever faster."""
    rows = spark.range(100_000).selectExpr(f"{values} AS v")
    sizes = rows.groupBy(balanced_blocks(rows, "v", 64).alias("b")).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).orderBy("b").collect()
    repeated = rows.groupBy("v").count().agg(F.max("count")).first()[0]
    assert max(s.n for s in sizes) <= 2 * 100_000 / 64 + repeated
    assert all(a.high < b.low for a, b in zip(sizes, sizes[1:]))
