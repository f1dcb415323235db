"""Stream forms of the per-row stateful operators equal their batch forms over the same deliveries."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from eventflow.plans import calls
from eventflow.schemas import CALL_LOG
from eventflow.streaming.runner import BatchTable, await_done
from eventflow.streaming.state import keyed_fold
from tests.compare import same_multiset


@pytest.fixture(scope="module")
def call_files(spark, sf0001):
    path = os.path.join(tempfile.mkdtemp(prefix="eventflow-st-"), "calls")
    calls_df = spark.read.parquet(f"{sf0001}/call_logs.parquet")
    bounds = list(calls_df.selectExpr("percentile(seq, array(0.25, 0.5, 0.75)) AS q").first()["q"])
    edges = [None, *bounds, None]
    for lo, hi in zip(edges, edges[1:]):  # one file per seq range, written in order so they stream in order
        part = calls_df
        if lo is not None:
            part = part.where(F.col("seq") > lo)
        if hi is not None:
            part = part.where(F.col("seq") <= hi)
        part.coalesce(1).write.mode("append").parquet(path)
    return path


def _run(spark, call_files, kind, value, where=None):
    s = spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(call_files)
    s = s.dropDuplicates(["seq"])
    if where is not None:
        s = s.where(where)
    out, ckpt = tempfile.mkdtemp(prefix="st-out-"), tempfile.mkdtemp(prefix="st-ckpt-")
    table = BatchTable(out)
    q = (keyed_fold(s, "sid", "seq", value, kind).writeStream.outputMode("append")
         .option("checkpointLocation", ckpt).foreachBatch(table.write).trigger(availableNow=True).start())
    await_done(q)
    return table.read_all(spark).drop("batch_id")


def test_running_sum_stream(spark, call_files, sf0001):
    got = _run(spark, call_files, "running_sum", "duration").select(
        "seq", "sid", F.col("total").alias("running_duration"))
    assert same_multiset(got, calls.running_duration_sum(spark, sf0001))


def test_retract_changelog_stream(spark, call_files, sf0001):
    got = _run(spark, call_files, "retract_count", "duration").select(
        "seq", F.col("sid").alias("id"), "is_insert", F.col("count").alias("log_count"))
    assert same_multiset(got, calls.station_count_retract_changelog(spark, sf0001))


def test_new_max_stream(spark, call_files, sf0001):
    got = _run(spark, call_files, "new_max", "duration", F.col("call_type") == "success").select(
        "seq", "sid", F.col("max_value").alias("max_duration"))
    assert same_multiset(got, calls.station_max_upsert_changelog(spark, sf0001))


def test_count_window_stream(spark, call_files, sf0001):
    got = _run(spark, call_files, "count_window", "duration").select(
        "sid", F.col("window_no").alias("pair_no"), F.col("avg").alias("avg_duration"))
    assert same_multiset(got, calls.count_window_average(spark, sf0001))


def test_lateness_stream_equals_batch(spark, call_files, sf0001):
    from eventflow.streaming.lateness import final_counts, side_output, start_lateness_stream
    s = spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(call_files).dropDuplicates(["seq"])
    out, ckpt = tempfile.mkdtemp(prefix="late-out-"), tempfile.mkdtemp(prefix="late-ckpt-")
    await_done(start_lateness_stream(spark, s, out, ckpt))
    assert same_multiset(final_counts(spark, out), calls.allowed_lateness_success_count(spark, sf0001))
    assert same_multiset(side_output(spark, out), calls.late_call_side_output(spark, sf0001))
    updates = spark.read.parquet(f"{out}/counts")
    assert updates.select("batch_id").distinct().count() > 1


def test_only_successful_calls_fields_go_through_the_watermark_scan(spark, tmp_path, monkeypatch):
    """Made-up calls: those of other types, or of none, move the watermark but are neither counted nor written."""
    from eventflow.streaming import lateness
    scanned, scan = [], lateness.with_watermark_before
    monkeypatch.setattr(lateness, "with_watermark_before", lambda df, *a: scanned.append(df.collect()) or scan(df, *a))
    rows = [(0, "a", "1", None, "success", 1_000, 5, None), (1, "a", "2", "3", "fail", 45_000, 0, None),
            (2, "a", None, "3", "success", 2_000, 6, None), (3, "a", "4", "5", None, 90_000, 7, None),
            (4, None, "6", "7", "success", 30_000, None, None), (5, "a", "8", "9", "success", 85_000, 8, None)]
    lateness.lateness_process(spark, str(tmp_path))(spark.createDataFrame(rows, CALL_LOG), 0)
    assert [tuple(r) for r in scanned[0] if r.seq in (1, 3)] == [(1, None, None, None, None, 45_000, None), (3, None, None, None, None, 90_000, None)]
    counts = spark.read.parquet(f"{tmp_path}/counts").orderBy("seq").select("seq", "sid", "route", "call_count").collect()
    assert [tuple(r) for r in counts] == [(0, "a", "on_time", 1), (2, "a", "late", 2), (5, "a", "on_time", 1)]
    assert [tuple(r)[:7] for r in lateness.side_output(spark, str(tmp_path)).collect()] == [(4, None, "6", "7", "success", 30_000, None)]


@pytest.mark.parametrize("slide", [None, 10])
def test_longest_stream_equals_batch(spark, call_files, sf0001, slide):
    from eventflow.streaming.longest import results, start_longest_stream
    s = spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(call_files).dropDuplicates(["seq"])
    out, ckpt = tempfile.mkdtemp(prefix="long-out-"), tempfile.mkdtemp(prefix="long-ckpt-")
    await_done(start_longest_stream(spark, s, out, ckpt, slide_s=slide))
    want = (calls.longest_success_call_tumbling(spark, sf0001) if slide is None
            else calls.longest_success_call_sliding(spark, sf0001))
    assert same_multiset(results(spark, out).select(*want.columns), want)


def test_queue_ingest_stream_with_restart(spark, sf0001):
    from eventflow.plans.queue import queue_call_ingest
    from eventflow.schemas import QUEUE_RECORD
    from eventflow.streaming.queue import start_queue_ingest
    from eventflow.streaming.runner import run_batches
    src = os.path.join(tempfile.mkdtemp(prefix="q-src-"), "records")
    recs = spark.read.parquet(f"{sf0001}/queue_records.parquet")
    recs.repartition(3).write.parquet(src)
    out, ckpt = tempfile.mkdtemp(prefix="q-out-"), tempfile.mkdtemp(prefix="q-ckpt-")
    stream = lambda: spark.readStream.schema(QUEUE_RECORD).option("maxFilesPerTrigger", 1).parquet(src)
    run_batches(start_queue_ingest(stream(), out, ckpt, available_now=False), 1)
    recs.limit(40).write.mode("append").parquet(src)  # records delivered again after the restart
    await_done(start_queue_ingest(stream(), out, ckpt))
    want = queue_call_ingest(spark, sf0001)
    got_ok = BatchTable(f"{out}/calls").read_all(spark).drop("batch_id")
    assert same_multiset(got_ok, want.where("status = 'ok'").drop("status"))
    got_bad = BatchTable(f"{out}/quarantine").read_all(spark)
    assert got_bad.count() == want.where("status = 'rejected'").count()


def test_windowed_sql_stream_with_restart(spark, call_files, sf0001):
    from eventflow.plans.calls import TUMBLE_SUM_SQL
    from eventflow.streaming.calls import latest_groups, start_windowed_sql
    from eventflow.streaming.runner import run_batches
    out, ckpt = tempfile.mkdtemp(prefix="w-out-"), tempfile.mkdtemp(prefix="w-ckpt-")
    stream = lambda: (spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(call_files)
                      .dropDuplicates(["seq"]))
    keys = ["sid", "window_start"]
    run_batches(start_windowed_sql(spark, stream(), TUMBLE_SUM_SQL, keys, out, ckpt, available_now=False), 2)
    await_done(start_windowed_sql(spark, stream(), TUMBLE_SUM_SQL, keys, out, ckpt))
    got = latest_groups(spark, out, keys)
    assert same_multiset(got.select("sid", "duration_sum", "window_start", "window_end"),
                         calls.sql_tumble_success_duration(spark, sf0001))


def test_failure_timer_stream_equals_batch(spark, call_files, sf0001):
    from eventflow.streaming.timers import failure_timer_stream
    src = os.path.join(tempfile.mkdtemp(prefix="tm-src-"), "calls")
    files = sorted(f for f in os.listdir(call_files) if f.endswith(".parquet"))
    import shutil
    os.makedirs(src)
    import time
    for f in sorted(files, key=lambda f: os.path.getmtime(os.path.join(call_files, f))):
        shutil.copy(os.path.join(call_files, f), os.path.join(src, f))
        time.sleep(0.01)
    # an event far past every deadline, so timers still pending at the end fire
    sentinel = spark.createDataFrame([(10**12, "~end", None, "~end", "busy", 0, 0, None)], CALL_LOG) \
        .withColumn("ingest_ts", F.lit("2100-01-01 00:00:00").cast("timestamp"))
    sentinel.coalesce(1).write.mode("append").parquet(src)
    s = (spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(src).dropDuplicates(["seq"])
         .withColumn("is_fail", F.col("call_type") == "fail"))
    alerts = failure_timer_stream(s, "call_in", "ingest_ts", "seq", "is_fail", 5000, sentinel_key="~end")
    out, ckpt = tempfile.mkdtemp(prefix="tm-out-"), tempfile.mkdtemp(prefix="tm-ckpt-")
    table = BatchTable(out)
    await_done(alerts.writeStream.outputMode("append").option("checkpointLocation", ckpt)
               .foreachBatch(table.write).trigger(availableNow=True).start())
    got = table.read_all(spark).drop("batch_id")
    assert same_multiset(got, calls.callee_failure_timer_alert(spark, sf0001))


def test_triple_fail_stream_equals_batch(spark, call_files, sf0001):
    import shutil
    import time
    from eventflow.streaming.patterns import triple_fail_stream
    src = os.path.join(tempfile.mkdtemp(prefix="tf-src-"), "calls")
    os.makedirs(src)
    files = [f for f in os.listdir(call_files) if f.endswith(".parquet")]
    for f in sorted(files, key=lambda f: os.path.getmtime(os.path.join(call_files, f))):
        shutil.copy(os.path.join(call_files, f), os.path.join(src, f))
        time.sleep(0.01)
    # a failed call past every event time, so buffered calls are released at the end
    spark.createDataFrame([(10**12, "~end", None, "~end", "fail", 4 * 10**12, 0, None)], CALL_LOG) \
        .coalesce(1).write.mode("append").parquet(src)
    s = spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(src).dropDuplicates(["seq"])
    out, ckpt = tempfile.mkdtemp(prefix="tf-out-"), tempfile.mkdtemp(prefix="tf-ckpt-")
    table = BatchTable(out)
    await_done(triple_fail_stream(s, sentinel_key="~end").writeStream.outputMode("append")
               .option("checkpointLocation", ckpt).foreachBatch(table.write).trigger(availableNow=True).start())
    want = calls.callee_triple_fail_sequence(spark, sf0001)
    assert want.count() > 0 and same_multiset(table.read_all(spark).drop("batch_id"), want)


@pytest.fixture(scope="module")
def line_files(spark, sf0001):
    from eventflow.schemas import TEXT_LINE
    src = os.path.join(tempfile.mkdtemp(prefix="wl-src-"), "lines")
    lines = spark.read.parquet(f"{sf0001}/text_lines.parquet")
    for lo, hi in ((None, 150), (150, 300), (300, None)):  # line ranges in feed order, one file each
        part = lines if lo is None else lines.where(F.col("line_id") > lo)
        part = part if hi is None else part.where(F.col("line_id") <= hi)
        part.coalesce(1).write.mode("append").parquet(src)
    # a line read long after the others, so every window and session closes
    spark.createDataFrame([(10**9, "end", None, "")], TEXT_LINE) \
        .withColumn("received_at", F.lit("2100-01-01 00:00:00").cast("timestamp")) \
        .coalesce(1).write.mode("append").parquet(src)
    return src


def _window_stream(spark, line_files, build):
    from eventflow.schemas import TEXT_LINE
    lines = spark.readStream.schema(TEXT_LINE).option("maxFilesPerTrigger", 1).parquet(line_files)
    out, ckpt = tempfile.mkdtemp(prefix="ws-out-"), tempfile.mkdtemp(prefix="ws-ckpt-")
    table = BatchTable(out)
    await_done(build(lines).writeStream.outputMode("append").option("checkpointLocation", ckpt)
               .foreachBatch(table.write).trigger(availableNow=True).start())
    return table.read_all(spark).drop("batch_id")


def test_processing_time_call_window_streams(spark, call_files, sf0001):
    import shutil
    import time
    from eventflow.plans.calls import CALL_COLUMNS
    from eventflow.streaming.windows import windowed_stream
    src = os.path.join(tempfile.mkdtemp(prefix="cw-src-"), "calls")
    os.makedirs(src)
    files = [f for f in os.listdir(call_files) if f.endswith(".parquet")]
    for f in sorted(files, key=lambda f: os.path.getmtime(os.path.join(call_files, f))):
        shutil.copy(os.path.join(call_files, f), os.path.join(src, f))
        time.sleep(0.01)
    # a delivery received long after the others, so every window closes; it is left out of the results
    spark.createDataFrame([(10**12, "~end", None, None, "busy", 0, 0, None)], CALL_LOG) \
        .withColumn("ingest_ts", F.lit("2100-01-01 00:00:00").cast("timestamp")).coalesce(1) \
        .write.mode("append").parquet(src)

    def run(build):
        s = spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(src).dropDuplicates(["seq"])
        out, ckpt = tempfile.mkdtemp(prefix="cw-out-"), tempfile.mkdtemp(prefix="cw-ckpt-")
        table = BatchTable(out)
        await_done(build(s).writeStream.outputMode("append").option("checkpointLocation", ckpt)
                   .foreachBatch(table.write).trigger(availableNow=True).start())
        return table.read_all(spark).drop("batch_id")

    per_station = run(lambda s: windowed_stream(s, ["sid"], "ingest_ts", 5, None,
                                                [F.sum("duration").alias("duration_sum")]))
    assert same_multiset(per_station.where("sid <> '~end'"), calls.station_window_duration_sum(spark, sf0001))
    top = F.max_by(F.struct(*CALL_COLUMNS), F.struct("duration", "seq")).alias("top")
    longest = run(lambda s: windowed_stream(s, [], "ingest_ts", 5, None, [top]))
    longest = longest.select("window_start", "window_end", *[F.col(f"top.{c}").alias(c) for c in CALL_COLUMNS])
    assert same_multiset(longest.where("sid <> '~end'"), calls.all_stations_longest_call_tumbling(spark, sf0001))
    # the closing delivery contributes no duration, so its own windows sum to null and are left out
    kept_duration = F.sum(F.when(F.col("sid") != "~end", F.col("duration"))).alias("duration_sum")
    sliding = run(lambda s: windowed_stream(s, [], "ingest_ts", 5, 3, [kept_duration]))
    assert same_multiset(sliding.where("duration_sum IS NOT NULL"),
                         calls.all_stations_sliding_duration_sum(spark, sf0001))


def test_event_time_call_window_streams(spark, call_files, sf0001):
    import shutil
    import time
    from eventflow.streaming.windows import windowed_stream
    src = os.path.join(tempfile.mkdtemp(prefix="ew-src-"), "calls")
    os.makedirs(src)
    files = [f for f in os.listdir(call_files) if f.endswith(".parquet")]
    for f in sorted(files, key=lambda f: os.path.getmtime(os.path.join(call_files, f))):
        shutil.copy(os.path.join(call_files, f), os.path.join(src, f))
        time.sleep(0.01)
    # a call far past every event time, so every window closes; its own windows are left out
    spark.createDataFrame([(10**12, "~end", None, None, "busy", 4 * 10**12, 0, None)], CALL_LOG) \
        .coalesce(1).write.mode("append").parquet(src)

    def run(build):
        s = (spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(src).dropDuplicates(["seq"])
             .withColumn("ts", F.timestamp_millis("call_time")))
        out, ckpt = tempfile.mkdtemp(prefix="ew-out-"), tempfile.mkdtemp(prefix="ew-ckpt-")
        table = BatchTable(out)
        await_done(build(s).writeStream.outputMode("append").option("checkpointLocation", ckpt)
                   .foreachBatch(table.write).trigger(availableNow=True).start())
        return table.read_all(spark).drop("batch_id").where("sid <> '~end'")

    delay = 7 * 3600  # above the calls' worst arrival delay, so no call is dropped as late
    counts = run(lambda s: windowed_stream(s, ["sid"], "ts", 5, None, [F.count("sid").alias("count")], delay))
    assert same_multiset(counts, calls.table_tumble_call_count(spark, sf0001))
    hop = run(lambda s: windowed_stream(s.where("call_type = 'success' OR sid = '~end'"), ["sid"], "ts", 10, 5,
                                        [F.sum("duration").alias("duration_sum")], delay))
    assert same_multiset(hop.select("sid", "duration_sum", "window_start", "window_end"),
                         calls.sql_hop_success_duration(spark, sf0001))


def test_count_changes_are_emitted_per_batch(spark, call_files, sf0001):
    from eventflow.plans.streams import station_count_changes
    s = spark.readStream.schema(CALL_LOG).option("maxFilesPerTrigger", 1).parquet(call_files)
    rows = station_count_changes(s).orderBy("batch_id").collect()
    counts = {}
    for r in rows:
        assert r.log_count > counts.get(r.id, 0)
        counts[r.id] = r.log_count
    assert counts == {r.id: r.log_count for r in calls.station_call_count(spark, sf0001).collect()}
    assert len({r.batch_id for r in rows}) == 4


def test_slow_sequences_over_several_batches(spark, tmp_path):
    """Made-up requests in four files, some later than the accepted delay: the matches are those of the accepted ones."""
    import random

    from eventflow.streaming.bounded_delay import matches_of, results, start_slow_sequences
    rng, newest, rows, accepted = random.Random(5), None, [], []
    for i in range(800):
        t = i * 50 - rng.choice([0, 0, 100, 700, 1500])
        row = (rng.choice("ab"), i, t, rng.choice([10, 5000, 5000, None]))
        rows.append(row)
        if (newest is None or t >= newest - 1000) and (row[3] or 0) > 3000:
            accepted.append(row)
        newest = t if newest is None else max(newest, t)
    schema = "api string, seq long, request_time long, cost_time int"
    for i in range(4):
        spark.createDataFrame(rows[i * 200:i * 200 + 200], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    s = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    await_done(start_slow_sequences(spark, s, f"{tmp_path}/out", f"{tmp_path}/ckpt", 3000, 300, 1000))
    want = matches_of(spark.createDataFrame(accepted, schema), 300)
    assert want.count() > 50
    assert same_multiset(results(spark, f"{tmp_path}/out", 300), want)
    assert spark.read.parquet(f"{tmp_path}/out/too_late").count() == sum(
        t < max((r[2] for r in rows[:i]), default=t) - 1000 for i, (_, _, t, _) in enumerate(rows))
