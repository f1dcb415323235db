"""Jobs whose results SQL cannot state exactly: checked against models, bounds, round trips and
stream-versus-batch runs."""

import math
import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventflow.plans import calls, connectors, generation, lines, network, streams
from eventflow.schemas import CALL_LOG, CALL_LOG_LINE
from eventflow.sinks.files import write_call_lines
from eventflow.sources.text import text_scan_charset
from eventflow.streaming import calls as call_streams
from eventflow.streaming.runner import await_done
from tests.compare import same_multiset
from tests.test_operators import timer_model


def _dir(*parts):
    return os.path.join(os.environ["TEST_DATA_DIR"], *parts)


def _tmp(name):
    return os.path.join(tempfile.mkdtemp(prefix="eventflow-t-"), name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failure_timer_job_matches_model(spark, folder):
    df = pq.read_table(_dir(folder, "call_logs.parquet")).to_pandas().drop_duplicates("seq").sort_values("seq")
    df = df[df.call_in.notna()]
    us = (df.ingest_ts.astype("int64") // 1000).tolist() if str(df.ingest_ts.dtype).endswith("[ns, UTC]") else \
        [int(t.timestamp() * 1_000_000) for t in df.ingest_ts]
    events = list(zip(df.call_in.tolist(), us, (df.call_type == "fail").tolist()))
    want = timer_model(events, 5_000_000)
    out = calls.callee_failure_timer_alert(spark, _dir(folder), block_width=50_000)
    got = sorted((r["call_in"], int(r["alert_time"].timestamp() * 1_000_000 + 0.5)) for r in out.collect())
    assert got == want


def test_approx_distinct_callers_within_bound(spark, odd):
    out = calls.approx_distinct_callers_per_station(spark, odd)
    exact = (spark.read.parquet(f"{odd}/call_logs.parquet").dropDuplicates(["seq"])
             .groupBy("sid", F.window(F.timestamp_millis("call_time"), "1 day").start.alias("day"))
             .agg(F.countDistinct("call_out").alias("d"), F.count("*").alias("n")))
    rows = out.join(exact, ["sid", "day"]).collect()
    assert len(rows) == out.count() == exact.count()
    for r in rows:
        assert r["calls"] == r["n"]
        if r["d"] == 0:
            assert r["distinct_callers_est"] == 0
        else:
            assert abs(r["distinct_callers_est"] - r["d"]) <= 0.05 * r["d"]


def test_synthetic_calls(spark, sf0001):
    a = generation.synthetic_call_generation(spark, sf0001, n=5000, seed=3, start_ms=10_000_000)
    b = generation.synthetic_call_generation(spark, sf0001, n=5000, seed=3, start_ms=10_000_000)
    c = generation.synthetic_call_generation(spark, sf0001, n=5000, seed=4, start_ms=10_000_000)
    assert same_multiset(a, b) and a.count() == 5000
    assert a.join(c, list(a.columns)).count() < 1000
    p = a.toPandas()
    assert sorted(p.seq) == list(range(5000))
    assert set(p.sid) == {f"station_{i}" for i in range(10)}
    assert set(p.call_type) == {"success", "busy", "fail", "barring"}
    assert p.duration.between(0, 19).all() and p.duration.nunique() == 20
    assert p.call_time.between(10_000_000 - 6_000_000, 10_000_000 + 1_000_000 - 1).all()
    assert p.call_out.str.fullmatch(r"1860000\d{4}").all() and p.call_in.str.fullmatch(r"1890000\d{4}").all()


def test_synthetic_requests(spark, sf0001):
    a = generation.synthetic_request_generation(spark, sf0001, n=3000, seed=1, start_ms=0, rate=100).toPandas()
    b = generation.synthetic_request_generation(spark, sf0001, n=3000, seed=1, start_ms=0, rate=100).toPandas()
    assert a.equals(b)
    assert sorted(a.seq) == list(range(3000))
    uuid4 = r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
    assert a.message.is_unique and a.message.str.fullmatch(uuid4).all()
    assert a.cost_time.between(0, 3198).all()
    base = (a.seq // 100) * 1000
    assert ((a.request_time >= base) & (a.request_time < base + 1000)).all()
    pairs = set(zip(a.visitor, a.ip))
    assert len(pairs) == 4 and len({v for v, _ in pairs}) == 4


def test_gbk_files_round_trip(spark):
    # Made-up lines for the test, with CJK text, tabs, blank and empty lines.
    values = ["基站 通话", "", "   ", "a\tb ", "ASCII only", "中文,逗号\"引号"]
    path = _tmp("gbk")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "wb") as f:
        for v in values:
            f.write(v.encode("gbk") + b"\n")
    got = sorted(r["value"] for r in text_scan_charset(spark, path, "GBK").collect())
    assert got == sorted(values)


def test_csv_table_batch_equals_stream(spark, sf0001):
    calls_df = spark.read.parquet(f"{sf0001}/call_logs.parquet").dropDuplicates(["seq"])
    path = _tmp("csv")
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                              for c in ["sid", "call_out", "call_in", "call_type", "call_time", "duration"]])
    calls_df.repartitionByRange(3, "seq").select(line).write.text(path)
    batch = streams.csv_positive_duration(spark, path)
    stream = streams.csv_positive_duration_stream(spark, path)
    assert batch.count() == calls_df.where("duration > 0").count() == stream.count()
    assert same_multiset(batch, stream)


def test_exactly_once_append_survives_restart_and_replays(spark, sf0001):
    src = _tmp("calls")
    calls_df = spark.read.parquet(f"{sf0001}/call_logs.parquet")
    calls_df.repartitionByRange(4, "seq").write.parquet(src)
    target, ckpt = _tmp("target"), _tmp("ckpt")
    first = call_streams.start_exactly_once_append(call_streams.call_stream(spark, src, 1), target, ckpt, False)
    from eventflow.streaming.runner import run_batches
    run_batches(first, 2)
    # the same rows delivered again in a new file (a replay) must not add rows
    calls_df.limit(50).write.mode("append").parquet(src)
    second = call_streams.start_exactly_once_append(call_streams.call_stream(spark, src, 1), target, ckpt, True)
    await_done(second)
    got = call_streams.read_target(spark, target)
    want = calls_df.dropDuplicates(["seq"])
    assert got.count() == want.count()
    assert same_multiset(got.select(*CALL_LOG.names), want.select(*CALL_LOG.names))
    # the whole input again under a new checkpoint
    await_done(call_streams.start_exactly_once_append(call_streams.call_stream(spark, src, 1), target, _tmp("ckpt")))
    assert call_streams.read_target(spark, target).count() == want.count()


def test_a_maximum_is_emitted_only_when_it_changes(spark):
    from eventflow.streaming.runner import ChangedGroups
    out = ChangedGroups(_tmp("maxima"), ["k"], "m")
    batches = [[("a", 3), ("b", None)], [("a", 3), ("b", 1), ("c", 2)], [("a", 5), ("c", 2)]]
    for i, rows in enumerate(batches):
        for _ in range(2):  # every batch runs twice, as after a failure
            out.write(spark.createDataFrame(rows, "k string, m long"), i)
    changes = {(r.batch_id, r.k, r.m) for r in out.changes.read_all(spark).collect()}
    assert changes == {(0, "a", 3), (0, "b", None), (1, "b", 1), (1, "c", 2), (2, "a", 5)}
    assert sorted(map(tuple, out.read_latest(spark).collect())) == [("a", 5), ("b", 1), ("c", 2)]


def test_a_registered_table_is_not_pointed_elsewhere_unasked(spark, sf0001, odd):
    from eventflow.sources.catalog import register_external_table, select_from_catalog
    before = spark.catalog.currentDatabase()
    register_external_table(spark, "catalog_test", "calls", f"{sf0001}/call_logs.parquet")
    with pytest.raises(ValueError):
        register_external_table(spark, "catalog_test", "calls", f"{odd}/call_logs.parquet")
    rows = select_from_catalog(spark, "spark_catalog", "catalog_test", "calls", "seq")
    assert rows.count() == spark.read.parquet(f"{sf0001}/call_logs.parquet").count()
    assert spark.catalog.currentDatabase() == before


def test_stream_view_matches_batch(spark, sf0001):
    out, ckpt = _tmp("rows"), _tmp("ckpt")
    src = _tmp("lines")
    spark.read.parquet(f"{sf0001}/call_log_lines.parquet").write.parquet(src)
    call_streams.positive_duration_stream(spark.readStream.schema(CALL_LOG_LINE).parquet(src), out, ckpt)
    got = spark.read.parquet(f"{out}/rows").drop("batch_id")
    want = lines.stream_view_positive_duration(spark, sf0001)
    assert got.count() == want.count() and same_multiset(got, want)
    rejected = spark.read.parquet(f"{out}/rejected").first()["rejected"]
    assert rejected == lines.call_log_csv_ingest(spark, sf0001).where("status = 'rejected'").count()


def test_ingest_writes_calls_and_quarantine(spark, odd):
    a, b = _tmp("calls"), _tmp("quarantine")
    counts = lines.ingest_call_lines(spark, spark.read.parquet(f"{odd}/call_log_lines.parquet"), a, b)
    total = spark.read.parquet(f"{odd}/call_log_lines.parquet").count()
    assert counts["ok"] + counts["rejected"] == total
    assert spark.read.parquet(a).count() == counts["ok"]
    q = spark.read.parquet(b)
    assert q.columns == ["offset", "path", "value"] and q.count() == counts["rejected"]


def test_rolling_files_respect_size_limit(spark, sf0001):
    out = _tmp("parts")
    write_call_lines(spark.read.parquet(f"{sf0001}/call_logs.parquet").dropDuplicates(["seq"]), out,
                     max_file_bytes=20_000, max_line_bytes=100)
    sizes = [os.path.getsize(os.path.join(out, f)) for f in os.listdir(out) if f.startswith("part-")]
    assert len(sizes) > 1 and max(sizes) <= 20_000


def test_hourly_archive_stream_equals_batch(spark, sf0001):
    src = _tmp("calls")
    spark.read.parquet(f"{sf0001}/call_logs.parquet").write.parquet(src)
    out, ckpt = _tmp("archive"), _tmp("ckpt")
    await_done(call_streams.archive_stream(spark, src, out, ckpt))
    await_done(call_streams.archive_stream(spark, src, out, ckpt))  # a restart adds nothing
    got = spark.read.text(out).select("bucket", "value")
    want = connectors.hourly_call_file_archive(spark, sf0001).withColumnRenamed("line", "value")
    assert got.count() == want.count() and same_multiset(got, want)


class FileHash:
    """A stand-in hash client for the test: each task appends its HSET batches to its own file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, uuid.uuid4().hex)

    def hset(self, name, mapping):
        with open(self.path, "a") as f:
            for k, v in mapping.items():
                f.write(f"{name}\x01{k}\x01{v}\n")


def test_catalog_listing_and_select(spark, sf0001):
    sel = connectors.catalog_table_select(spark, sf0001)
    assert sel.count() == spark.read.parquet(f"{sf0001}/call_logs.parquet").count()
    listing = {(r["section"], r["name"]) for r in connectors.catalog_listing(spark, sf0001).collect()}
    assert ("database", "station_db") in listing and ("table", "call_logs") in listing
    assert {("column", c) for c in CALL_LOG.names} <= listing


def test_peak_concurrency_blocked(spark, odd):
    assert same_multiset(calls.station_peak_concurrent_calls(spark, odd, block_ms=3_600_000),
                         calls.station_peak_concurrent_calls(spark, odd))


def test_forecast_beats_repeating_the_day_before(spark, sf001):
    rows = network.station_traffic_forecast(spark, sf001).selectExpr("sid", "hour(hour_start) AS hour", "forecast", "calls").toPandas()
    repeat = spark.read.parquet(f"{sf001}/call_logs.parquet").where(
        "ingest_ts < timestamp'2026-03-08' and to_date(timestamp_millis(call_time)) = '2026-03-07'").groupBy(
        "sid", F.expr("hour(timestamp_millis(call_time))").alias("hour")).agg(F.count_distinct("seq").alias("repeated")).toPandas()
    both = rows.merge(repeat, "left", ["sid", "hour"]).fillna({"repeated": 0})
    assert len(rows) == 24 * rows["sid"].nunique() and (rows["forecast"] >= 0).all()
    assert ((both["forecast"] - both["calls"]) ** 2).sum() <= 0.75 * ((both["repeated"] - both["calls"]) ** 2).sum()
