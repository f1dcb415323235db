"""Jobs over the call log (``call_logs``): projections, routing, running aggregates, changelogs, windows,
watermarks and lateness, timers and sequence patterns.

Replayed deliveries (rows repeating ``seq``) are collapsed first; ``seq`` is the arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from eventflow.functions.timefmt import DISPLAY_FORMAT, format_at_offset, millis_to_ts
from eventflow.operators import changelog, transforms
from eventflow.operators.patterns import sequence_matches
from eventflow.operators.scan import Running, balanced_blocks, block_of, running_aggregates
from eventflow.operators.timers import failure_timer_alerts
from eventflow.operators.watermark import lateness, window_dropped, with_watermark_before
from eventflow.operators.windows import time_window, with_window_bounds, windowed_top
from eventflow.schemas import CALL_FIELDS
from eventflow.session import view_name
from eventflow.sources.tables import call_deliveries, read_table

CALL_COLUMNS = ["seq", *CALL_FIELDS]


def _calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Call deliveries (replays collapsed) with the given columns."""
    return call_deliveries(spark, data_dir, *columns)


def _raw_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Call rows with replays still in; jobs built on ordered scans collapse them inside the scan's shuffle."""
    return read_table(spark, data_dir, "call_logs").select("seq", *[c for c in columns if c != "seq"])


def _blocks(df: DataFrame, order_col: str, width: int | None) -> Column:
    """Scan blocks over ``order_col``: fixed ``width`` when given, else sized from the data."""
    return block_of(order_col, width) if width else balanced_blocks(df, order_col)


# ---------------------------------------------------------------- projections, filters, routing

def station_filter(spark: SparkSession, data_dir: str, station: str = "BS-00017") -> DataFrame:
    """Calls of one base station (exact match on ``sid``)."""
    return _calls(spark, data_dir, *CALL_COLUMNS).where(F.col("sid") == F.lit(station)).select(*CALL_COLUMNS)


def station_call_time_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each call mapped to its station and call time."""
    return _calls(spark, data_dir, "sid", "call_time").select("seq", "sid", "call_time")


def call_fields_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six text rows per call, positions 0-5: sid, call_in, call_out, call_time, call_type, duration."""
    return transforms.flatten_fields(_calls(spark, data_dir, *CALL_COLUMNS), "seq",
                                     ["sid", "call_in", "call_out", "call_time", "call_type", "duration"])


def call_side_output_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls routed to side outputs ``success`` and ``fail`` (exact type match); others go nowhere.

    The result is the union of the routes; ``transforms.split_routes`` gives each route as its own output.
    """
    routed = transforms.route(_calls(spark, data_dir, *CALL_COLUMNS), F.col("call_type"),
                              {"success": "success", "fail": "fail"})
    return routed.where(F.col("route").isNotNull()).select("route", *CALL_COLUMNS)


def fail_calls_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls with the first five fields renamed by position and ``duration`` dropped."""
    return renamed_fails(_calls(spark, data_dir, *CALL_COLUMNS))


def renamed_fails(calls: DataFrame) -> DataFrame:
    renamed = transforms.rename_by_position(calls.select(*CALL_FIELDS),
                                            ["id", "call_out", "call_in", "call_type", "call_time"])
    return renamed.where(F.col("call_type") == "fail")


def call_time_localize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time timestamp of each call and its display texts in UTC and UTC+8."""
    calls = _calls(spark, data_dir, "call_time").withColumn("event_ts", millis_to_ts(F.col("call_time")))
    return calls.select("seq", "event_ts",
                        format_at_offset(F.col("event_ts"), "+00:00").alias("utc_text"),
                        format_at_offset(F.col("event_ts"), "+08:00").alias("utc8_text"))


def ingest_freshness_check(spark: SparkSession, data_dir: str, lag_ms: int = 5000) -> DataFrame:
    """Route each call ``fresh`` or ``stale`` against processing time minus a lag.

    ``lag_ms`` is processing time (ms) minus call time; stale when above the lag. ``transforms.split_routes``
    delivers the stale rows as their own output.
    """
    calls = _calls(spark, data_dir, "sid", "call_time", "ingest_ts").withColumn(
        "lag_ms", F.unix_millis(F.col("ingest_ts")) - F.col("call_time"))
    return calls.select("seq", "sid", "lag_ms",
                        F.when(F.col("lag_ms") > lag_ms, "stale").otherwise("fresh").alias("route"))


# ---------------------------------------------------------------- running aggregates and changelogs

def running_duration_sum(spark: SparkSession, data_dir: str, block_width: int | None = None) -> DataFrame:
    """Per station, the running sum of duration up to each call in arrival order."""
    raw = _raw_calls(spark, data_dir, "sid", "duration")
    out = running_aggregates(raw, ["sid"], ["seq"], _blocks(raw, "seq", block_width),
                             [Running("running_duration", "sum", "duration")], distinct_rows=True)
    return out.select("seq", "sid", "running_duration")


def station_running_time_reduce(spark: SparkSession, data_dir: str, block_width: int | None = None) -> DataFrame:
    """Per station, the running sum of call times as decimal(38,0), which cannot overflow."""
    raw = _raw_calls(spark, data_dir, "sid", "call_time")
    calls = raw.select("seq", "sid", F.col("call_time").cast("decimal(38,0)").alias("t"))
    out = running_aggregates(calls, ["sid"], ["seq"], _blocks(raw, "seq", block_width),
                             [Running("call_time_sum", "sum", "t")], distinct_rows=True)
    return out.select("seq", "sid", F.col("call_time_sum").cast("decimal(38,0)").alias("call_time_sum"))


def count_window_average(spark: SparkSession, data_dir: str, size: int = 2,
                         block_width: int | None = None) -> DataFrame:
    """Per station, the mean duration of each two consecutive calls; a leftover call emits nothing."""
    from eventflow.operators.windows import count_windows
    calls = _raw_calls(spark, data_dir, "sid", "duration")
    grouped = count_windows(calls, ["sid"], ["seq"], size, _blocks(calls, "seq", block_width), distinct_rows=True)
    out = (grouped.groupBy("sid", "window_no")
                  .agg(F.count("*").alias("n"), F.avg("duration").alias("avg_duration"))
                  .where(F.col("n") == size))
    return out.select("sid", F.col("window_no").alias("pair_no"), F.col("avg_duration").cast("double"))


def station_call_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls of every type per station (the final state of the continuously updated count)."""
    return (_calls(spark, data_dir, "sid").groupBy(F.col("sid").alias("id"))
            .agg(F.count(F.col("sid")).alias("log_count")))


def station_count_retract_changelog(spark: SparkSession, data_dir: str, block_width: int | None = None) -> DataFrame:
    """The per-station call count as a retract changelog: each later call retracts the old count, then
    inserts the new one."""
    calls = _raw_calls(spark, data_dir, "sid").select("seq", F.col("sid").alias("id"))
    counted = running_aggregates(calls, ["id"], ["seq"], _blocks(calls, "seq", block_width),
                                 [Running("log_count", "count", F.lit(1))], distinct_rows=True)
    return changelog.retract_rows(counted, "log_count").select("seq", "id", "is_insert", "log_count")


def station_max_upsert_changelog(spark: SparkSession, data_dir: str, block_width: int | None = None) -> DataFrame:
    """Inserts of the per-station longest successful call: a row whenever the maximum rises."""
    calls = (_raw_calls(spark, data_dir, "sid", "call_type", "duration")
             .where(F.col("call_type") == "success").select("seq", "sid", "duration"))
    scanned = running_aggregates(calls, ["sid"], ["seq"], _blocks(calls, "seq", block_width),
                                 [Running("_prior_max", "max", "duration", inclusive=False)], distinct_rows=True)
    return changelog.new_maximum_rows(scanned, "duration", "_prior_max").select(
        "seq", "sid", F.col("duration").alias("max_duration"))


# ---------------------------------------------------------------- grouped and windowed aggregates

def batch_sql_success_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls per station, by SQL over a call-log table declared in DDL."""
    from eventflow.sources.csv_tables import declare_parquet_table
    from eventflow.schemas import CALL_LOG
    table = view_name("station_log")
    declare_parquet_table(spark, table, f"{data_dir.rstrip('/')}/call_logs.parquet", CALL_LOG)
    return spark.sql(
        "SELECT sid, count(1) AS sid_count "
        f"FROM (SELECT DISTINCT seq, sid, call_type FROM {table}) "
        "WHERE call_type = 'success' GROUP BY sid")


def streaming_sql_max_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest successful call per station by SQL over the deliveries (the final state of the updating
    query; ``eventflow.streaming.state`` and ``start_windowed_sql`` run such SQL on a stream)."""
    return spark.sql(MAX_DURATION_SQL, calls=_calls(spark, data_dir, "sid", "call_type", "duration"))


# The query over a DataFrame passed as the ``calls`` argument of ``spark.sql`` (no view needed).
MAX_DURATION_SQL = ("SELECT sid, max(duration) AS max_duration FROM {calls} "
                    "WHERE call_type = 'success' GROUP BY sid")


def station_hourly_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC hour of call time: counts by type and talk time of successful calls."""
    calls = _calls(spark, data_dir, "sid", "call_type", "call_time", "duration") \
        .withColumn("ts", millis_to_ts(F.col("call_time")))
    t = F.col("call_type")
    known = t.isin("success", "busy", "fail", "barring")
    success_duration = F.when(t == "success", F.col("duration"))
    return (calls.groupBy("sid", F.window("ts", "1 hour").start.alias("hour_start"))
                 .agg(F.count("*").alias("calls"),
                      F.count_if(t == "success").alias("success"),
                      F.count_if(t == "busy").alias("busy"),
                      F.count_if(t == "fail").alias("fail"),
                      F.count_if(t == "barring").alias("barring"),
                      F.count_if(~known).alias("other"),
                      F.coalesce(F.sum(success_duration), F.lit(0)).cast("long").alias("success_duration"),
                      F.max(success_duration).alias("max_success_duration")))


def station_disorder_profile(spark: SparkSession, data_dir: str, late_ms: int = 10000) -> DataFrame:
    """Per station and UTC hour of call time: calls, late arrivals, clock-ahead calls and the worst delay."""
    calls = (_calls(spark, data_dir, "sid", "call_time", "ingest_ts")
             .withColumn("delay_ms", F.unix_millis(F.col("ingest_ts")) - F.col("call_time"))
             .withColumn("ts", millis_to_ts(F.col("call_time"))))
    return (calls.groupBy("sid", F.window("ts", "1 hour").start.alias("hour_start"))
                 .agg(F.count("*").alias("calls"),
                      F.count_if(F.col("delay_ms") > late_ms).alias("late_calls"),
                      F.count_if(F.col("delay_ms") < 0).alias("ahead_calls"),
                      F.max("delay_ms").alias("max_delay_ms")))


def approx_distinct_callers_per_station(spark: SparkSession, data_dir: str, log2_buckets: int = 14) -> DataFrame:
    """Per station and UTC day: exact call count and a HyperLogLog estimate of distinct callers.

    The sketch keeps memory per group fixed however large a station gets. It is exact for small groups, and with
    2^14 buckets its standard error is under 1% for large ones.
    """
    calls = _calls(spark, data_dir, "sid", "call_out", "call_time").withColumn("ts", millis_to_ts(F.col("call_time")))
    return (calls.groupBy("sid", F.window("ts", "1 day").start.alias("day"))
                 .agg(F.count("*").alias("calls"),
                      F.hll_sketch_estimate(F.hll_sketch_agg("call_out", log2_buckets)).cast("double").alias("distinct_callers_est")))


def call_resend_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct call (all six fields equal, nulls equal): first arrival, its ingest time and copies.

    A group of copies aggregates map-side first, so even a very large group sends one partial row per task.
    """
    return (_calls(spark, data_dir, *CALL_COLUMNS, "ingest_ts").groupBy(*CALL_FIELDS)
            .agg(F.min("seq").alias("first_seq"),
                 F.min_by("ingest_ts", "seq").alias("first_ingest_ts"),
                 F.count("*").alias("copies"))
            .select("first_seq", *CALL_FIELDS, "first_ingest_ts", "copies"))


def table_tumble_call_count(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Calls of every type per station per event-time window."""
    calls = _calls(spark, data_dir, "sid", "call_time").withColumn("ts", millis_to_ts(F.col("call_time")))
    return (calls.groupBy(time_window(F.col("ts"), size_s).alias("w"), "sid")
                 .agg(F.count("sid").alias("count"))
                 .select("sid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count"))


def sql_tumble_success_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL sum of successful durations per station per 5 s event-time window, with bounds."""
    view = view_name("station_calls")
    _calls(spark, data_dir, "sid", "call_type", "call_time", "duration").createOrReplaceTempView(view)
    return spark.sql(TUMBLE_SUM_SQL.replace("station_calls", view))


def sql_hop_success_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL sum of successful durations per station over 10 s event-time windows every 5 s."""
    view = view_name("station_calls")
    _calls(spark, data_dir, "sid", "call_type", "call_time", "duration").createOrReplaceTempView(view)
    return spark.sql(HOP_SUM_SQL.replace("station_calls", view))


_WINDOW_SUM_SQL = (
    "SELECT sid, sum(duration) AS duration_sum, w.start AS window_start, w.end AS window_end FROM ("
    "SELECT sid, duration, {window} AS w FROM station_calls WHERE call_type = 'success') "
    "GROUP BY sid, w")
TUMBLE_SUM_SQL = _WINDOW_SUM_SQL.format(window="window(timestamp_millis(call_time), '5 seconds')")
HOP_SUM_SQL = _WINDOW_SUM_SQL.format(
    window="window(timestamp_millis(call_time), '10 seconds', '5 seconds')")


def station_window_duration_sum(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Per station, the sum of durations in each processing-time window (by ``ingest_ts``)."""
    calls = _calls(spark, data_dir, "sid", "duration", "ingest_ts")
    return (calls.groupBy("sid", time_window(F.col("ingest_ts"), size_s).alias("w"))
            .agg(F.sum("duration").alias("duration_sum"))
            .select("sid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "duration_sum"))


def all_stations_longest_call_tumbling(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """The longest call over all stations per processing-time window, as a whole row (ties: later seq)."""
    calls = _calls(spark, data_dir, *CALL_COLUMNS, "ingest_ts")
    return windowed_top(calls, [], "ingest_ts", size_s, None, CALL_COLUMNS,
                        ["duration", "seq"])


def all_stations_sliding_duration_sum(spark: SparkSession, data_dir: str, size_s: int = 5,
                                      slide_s: int = 3) -> DataFrame:
    """Total call duration over all stations in sliding processing-time windows."""
    calls = _calls(spark, data_dir, "duration", "ingest_ts")
    return (calls.groupBy(time_window(F.col("ingest_ts"), size_s, slide_s).alias("w"))
            .agg(F.sum("duration").alias("duration_sum"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "duration_sum"))


# ---------------------------------------------------------------- event time, watermarks and lateness

def call_disorder_audit(spark: SparkSession, data_dir: str, delay_ms: int = 10000,
                        block_width: int | None = None) -> DataFrame:
    """Per call, the bounded-disorder watermark before it and how far behind that watermark it arrived."""
    calls = _raw_calls(spark, data_dir, "sid", "call_time")
    wm = with_watermark_before(calls, "call_time", delay_ms, block_width=block_width, distinct_rows=True)
    behind = F.col("wm_before") - F.col("call_time")
    return wm.select("seq", "sid", "call_time", "wm_before",
                     F.when(F.col("wm_before").isNull(), F.lit(None))
                      .otherwise(F.greatest(behind, F.lit(0))).alias("behind_ms"))


def longest_success_call(calls: DataFrame, delay_ms: int, size_s: int, slide_s: int | None,
                         block_width: int | None = None) -> DataFrame:
    """Longest successful call per station per event-time window under a bounded-disorder watermark.

    Every delivery moves the watermark (it is computed before the success filter); a success is dropped from
    a window whose last millisecond the watermark had reached before it arrived. Among the rest the longest
    call wins, ties going to the later arrival. Windows still open at the end are emitted.
    """
    wm = with_watermark_before(calls.select(*CALL_COLUMNS), "call_time", delay_ms, block_width=block_width,
                               distinct_rows=True)
    success = (wm.where(F.col("call_type") == "success")
                 .withColumn("ts", millis_to_ts(F.col("call_time"))))
    windows = with_window_bounds(success, "ts", size_s, slide_s)
    kept = windows.where(~window_dropped(F.unix_millis(F.col("window_end")), F.col("wm_before")))
    fields = ["seq", "call_out", "call_in", "call_time", "duration"]
    return (kept.groupBy("sid", "window_start", "window_end")
                .agg(F.max_by(F.struct(*fields), F.struct("duration", "seq")).alias("top"))
                .select("sid", "window_start", "window_end", *[F.col(f"top.{f}").alias(f) for f in fields]))


def longest_success_call_tumbling(spark: SparkSession, data_dir: str, delay_ms: int = 10000,
                                  size_s: int = 20) -> DataFrame:
    """Longest successful call per station per 20 s event-time window, with 10 s of tolerated disorder."""
    return longest_success_call(_raw_calls(spark, data_dir, *CALL_FIELDS), delay_ms, size_s, None)


def longest_success_call_sliding(spark: SparkSession, data_dir: str, delay_ms: int = 10000,
                                 size_s: int = 20, slide_s: int = 10) -> DataFrame:
    """As the tumbling job, over 20 s windows every 10 s."""
    return longest_success_call(_raw_calls(spark, data_dir, *CALL_FIELDS), delay_ms, size_s, slide_s)


def longest_success_call_sliding_ordered(spark: SparkSession, data_dir: str, size_s: int = 20,
                                         slide_s: int = 10) -> DataFrame:
    """The sliding job under the ascending-time watermark (largest time so far minus 1 ms)."""
    return longest_success_call(_raw_calls(spark, data_dir, *CALL_FIELDS), 1, size_s, slide_s)


def window_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tumbling longest-call results formatted with window bounds as epoch ms and as UTC date text."""
    top = longest_success_call_tumbling(spark, data_dir)
    start_ms, end_ms = F.unix_millis(F.col("window_start")), F.unix_millis(F.col("window_end"))
    start_text = F.date_format(F.col("window_start"), DISPLAY_FORMAT)
    end_text = F.date_format(F.col("window_end"), DISPLAY_FORMAT)
    report = F.format_string(
        "station %s window [%d, %d) = [%s, %s) longest success call seq %d lasted %d s",
        F.col("sid"), start_ms, end_ms, start_text, end_text, F.col("seq"), F.col("duration"))
    return top.select("sid", start_ms.alias("start_ms"), end_ms.alias("end_ms"), start_text.alias("start_text"),
                      end_text.alias("end_text"), "seq", "duration", report.alias("report"))


def success_lateness(calls: DataFrame, delay_ms: int = 10000, lateness_ms: int = 20000, size_s: int = 20,
                     block_width: int | None = None) -> DataFrame:
    """Every successful delivery with its window and route ``on_time``, ``late`` or ``dropped``.

    One pass serves both outputs of an allowed-lateness window: the counts (rows not dropped) and the side
    output (dropped rows), so no row can be claimed by both.
    """
    wm = with_watermark_before(calls.select(*CALL_COLUMNS), "call_time", delay_ms, block_width=block_width,
                               distinct_rows=True)
    success = (wm.where(F.col("call_type") == "success")
                 .withColumn("ts", millis_to_ts(F.col("call_time"))))
    windows = with_window_bounds(success, "ts", size_s)
    return windows.withColumn("route", lateness(F.unix_millis(F.col("window_end")), F.col("wm_before"),
                                                lateness_ms))


def success_call_lateness_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each successful call classified on time, late or dropped for its 20 s window."""
    return success_lateness(_raw_calls(spark, data_dir, *CALL_FIELDS)).select("seq", "sid", "window_start", "route")


def allowed_lateness_success_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls per station per 20 s window, counting on-time and late rows (the last count the
    window emits); dropped rows go to ``late_call_side_output``."""
    routed = success_lateness(_raw_calls(spark, data_dir, *CALL_FIELDS))
    return (routed.where(F.col("route") != "dropped")
                  .groupBy("sid", "window_start", "window_end").agg(F.count("*").alias("call_count")))


def late_call_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls too late even for the allowed lateness, unchanged."""
    routed = success_lateness(_raw_calls(spark, data_dir, *CALL_FIELDS))
    return routed.where(F.col("route") == "dropped").select(*CALL_COLUMNS)


# ---------------------------------------------------------------- timers and patterns

def callee_failure_timer_alert(spark: SparkSession, data_dir: str, timeout_ms: int = 5000,
                               block_width: int | None = None) -> DataFrame:
    """Per callee, alerts when a failed call is not followed by another call type within the timeout of
    processing time (``ingest_ts``)."""
    calls = _raw_calls(spark, data_dir, "call_in", "call_type", "ingest_ts")
    alerts = failure_timer_alerts(calls, "call_in", F.unix_micros(F.col("ingest_ts")), "seq",
                                  F.col("call_type") == "fail", timeout_ms * 1000,
                                  _blocks(calls, "seq", block_width), distinct_rows=True)
    return alerts.select("call_in", F.timestamp_micros(F.col("alert_us")).alias("alert_time"))


def callee_triple_fail_sequence(spark: SparkSession, data_dir: str, within_ms: int = 60000) -> DataFrame:
    """Per callee, three failed calls within 60 s of event time, other calls allowed in between."""
    calls = _raw_calls(spark, data_dir, "call_in", "call_type", "call_time")
    m = sequence_matches(calls, "call_in", "call_time", "seq", F.col("call_type") == "fail", 3, within_ms,
                         ["seq", "call_time"], distinct_rows=True)
    return m.select("call_in", "seq1", "seq2", "seq3", F.col("call_time1").alias("time1"),
                    F.col("call_time3").alias("time3"))


def station_daily_answer_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and UTC day of call time: attempts, answered (``success``), failed (``fail``), the
    answer-seizure ratio answered / attempts, and the mean talk time of answered calls (null if none)."""
    calls = _calls(spark, data_dir, "sid", "call_type", "call_time", "duration") \
        .withColumn("ts", millis_to_ts(F.col("call_time")))
    t = F.col("call_type")
    return (calls.groupBy("sid", F.window("ts", "1 day").start.alias("day"))
                 .agg(F.count("*").alias("attempts"), F.count_if(t == "success").alias("answered"),
                      F.count_if(t == "fail").alias("failed"),
                      F.avg(F.when(t == "success", F.col("duration"))).alias("avg_talk_s"))
                 .select("sid", "day", "attempts", "answered", "failed",
                         (F.col("answered") / F.col("attempts")).alias("answer_ratio"), "avg_talk_s"))


def station_peak_concurrent_calls(spark: SparkSession, data_dir: str, block_ms: int | None = None) -> DataFrame:
    """Per station and UTC hour, the most answered calls in progress at once, also in hours that no call starts in;
    a call of ``duration`` seconds occupies ``[call_time, call_time + duration * 1000)``.

    Each answered call with a positive duration becomes a +1 event at its start and a -1 event at its end;
    a 0 event at every full hour between carries it into that hour. The running sum of events per station along
    (time, ends before starts, seq) is the number of calls in progress. The running sum is a blocked scan, so the busiest station spreads over tasks.
    """
    calls = (_calls(spark, data_dir, "sid", "call_type", "call_time", "duration")
             .where((F.col("call_type") == "success") & (F.col("duration") > 0)))
    end, hour = F.col("call_time") + F.col("duration") * 1000, 3_600_000
    first, last = F.floor(F.col("call_time") / hour) + 1, F.floor((end - 1) / hour)
    carried = F.when(first <= last, F.transform(F.sequence(first, last), lambda h: F.struct(
        (h * hour).alias("t"), F.lit(0).alias("delta")))).otherwise(F.array())
    events = calls.select("sid", "seq", F.explode(F.concat(F.array(
        F.struct(F.col("call_time").alias("t"), F.lit(1).alias("delta")),
        F.struct(end.alias("t"), F.lit(-1).alias("delta"))), carried)).alias("e")).select("sid", "seq", "e.t", "e.delta")
    block = block_of("t", block_ms) if block_ms else balanced_blocks(events, "t")
    running = running_aggregates(events, ["sid"], ["t", "delta", "seq"], block,
                                 [Running("in_progress", "sum", "delta")])
    starts = running.where(F.col("delta") >= 0).withColumn("ts", millis_to_ts(F.col("t")))
    return (starts.groupBy("sid", F.window("ts", "1 hour").start.alias("hour_start"))
                  .agg(F.sum("delta").cast("long").alias("starts"), F.max("in_progress").cast("long").alias("peak_in_progress")))


def write_lateness_outputs(spark: SparkSession, data_dir: str, counts_out: str, side_out: str) -> dict:
    """One classification pass serving both outputs of the allowed-lateness window: the per-window counts of
    on-time and late successes to ``counts_out`` and the dropped successes to ``side_out``; returns their
    row counts. ``eventflow.streaming.lateness`` is the streaming form."""
    routed = success_lateness(_raw_calls(spark, data_dir, *CALL_FIELDS)).persist()
    try:
        counts = (routed.where(F.col("route") != "dropped")
                        .groupBy("sid", "window_start", "window_end").agg(F.count("*").alias("call_count")))
        counts.write.mode("overwrite").parquet(counts_out)
        routed.where(F.col("route") == "dropped").select(*CALL_COLUMNS).write.mode("overwrite").parquet(side_out)
    finally:
        routed.unpersist()
    return {"windows": spark.read.parquet(counts_out).count(), "dropped": spark.read.parquet(side_out).count()}
