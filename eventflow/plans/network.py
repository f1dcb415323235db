"""Reports for planning the station network: how callers move, when stations are busiest, and when they fall silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from eventflow.functions.parsing import parse_call_lines
from eventflow.functions.timefmt import millis_to_ts
from eventflow.operators.scan import Running, balanced_blocks, running_aggregates
from eventflow.schemas import CALL_FIELDS
from eventflow.session import scratch_dir
from eventflow.sources.queue import topic_records
from eventflow.sources.tables import read_table

HOUR_MS = 3_600_000


def caller_station_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ordered pair of stations, how often a caller's next call came from the second after one from the first, and how
    many callers did so. A call sent again counts once, at its first arrival.

    A caller's previous call is the largest (time, arrival, station) before it, a blocked running maximum, so one very
    busy caller spreads over tasks.
    """
    calls = (read_table(spark, data_dir, "call_logs").where(F.col("call_out").isNotNull())
             .groupBy(*CALL_FIELDS).agg(F.min("seq").alias("seq")).select("seq", "sid", "call_out", "call_time"))
    previous = Running("previous", "max", F.struct("call_time", "seq", "sid"), inclusive=False)
    moves = (running_aggregates(calls, ["call_out"], ["call_time", "seq"], balanced_blocks(calls, "call_time"), [previous])
             .select(F.col("previous.sid").alias("from_sid"), F.col("sid").alias("to_sid"), "call_out")
             .where(F.col("from_sid") != F.col("to_sid")))
    return (moves.groupBy("from_sid", "to_sid", "call_out").agg(F.count("*").alias("moves"))
                 .groupBy("from_sid", "to_sid").agg(F.sum("moves").alias("moves"), F.count("*").alias("callers")))


def station_silent_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, the runs of whole hours without any call between its first hour and the feed's last one, which may be
    incomplete. Calls timed after their own arrival have a wrong clock and don't count.

    Calls shrink to one row for each station and hour before anything is sorted.
    """
    hour = F.floor(F.col("call_time") / HOUR_MS)
    active = (read_table(spark, data_dir, "call_logs")
              .where(F.col("call_time") * 1000 <= F.unix_micros("ingest_ts"))
              .groupBy("sid", hour.alias("hour")).agg(F.count("*").alias("calls")))
    following = F.lead("hour").over(Window.partitionBy("sid").orderBy("hour"))
    gaps = active.select("sid", "hour", following.isNull().alias("still_silent"),
                         F.coalesce(following, active.agg(F.max("hour")).scalar()).alias("until"))
    silent = F.col("until") - F.col("hour") - 1
    return (gaps.where(silent > 0)
                .select("sid", millis_to_ts((F.col("hour") + 1) * HOUR_MS).alias("silent_from"),
                        millis_to_ts(F.col("until") * HOUR_MS).alias("silent_until"), silent.alias("hours"), "still_silent"))


def busiest_hours(calls: DataFrame) -> DataFrame:
    """Per station and UTC day, the hour in which its successful calls spent most time, ties to the earliest.

    Equal calls count once, with nulls and empty texts equal. A call counts in every hour it touches, for the time it
    spends there; calls of no time or more than a day are left out.
    """
    once = (calls.where((F.col("call_type") == "success") & F.col("duration").between(1, 86_400))
                 .select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("sid", "call_out", "call_in")], "call_time", "duration")
                 .distinct())
    start, end = F.col("call_time"), F.col("call_time") + F.col("duration") * 1000
    touched = once.select("sid", start.alias("start"), end.alias("end"), F.explode(
        F.sequence(F.floor(start / HOUR_MS), F.floor((end - 1) / HOUR_MS))).alias("hour"))
    inside = F.least("end", (F.col("hour") + 1) * HOUR_MS) - F.greatest("start", F.col("hour") * HOUR_MS)
    hourly = touched.groupBy("sid", "hour").agg(F.sum(inside).alias("traffic_ms"))
    top = F.max_by(F.struct("hour", "traffic_ms"), F.struct("traffic_ms", -F.col("hour"))).alias("top")
    return (hourly.groupBy("sid", F.floor(F.col("hour") / 24).alias("day")).agg(top)
                  .select("sid", millis_to_ts(F.col("day") * 24 * HOUR_MS).alias("day"),
                          millis_to_ts(F.col("top.hour") * HOUR_MS).alias("busy_hour_start"), "top.traffic_ms",
                          (F.col("top.traffic_ms") / HOUR_MS).alias("erlangs")))


def station_busy_hour_traffic(spark: SparkSession, data_dir: str, topic: str = "station-calls") -> DataFrame:
    """Each station's busiest hour of every day over all three call feeds: typed calls, call-log lines and queue records.

    Lines and records that can't be parsed go to a quarantine beside the report; the report is written as a table and
    read back.
    """
    out = scratch_dir(spark, "busy-hours")
    records = topic_records(read_table(spark, data_dir, "queue_records").select("topic", "partition", "offset", "value"), topic)
    lines = read_table(spark, data_dir, "call_log_lines").select(F.lit("lines").alias("feed"), "path", "offset", "value")
    queued = records.select(F.lit("queue").alias("feed"), F.concat_ws("/", "topic", "partition").alias("path"), "offset",
                            F.col("value").cast("string").alias("value"))
    parsed = parse_call_lines(lines.unionByName(queued), keep=["feed", "path", "offset", "value"])
    parsed.where(F.col("status") == "rejected").select("feed", "path", "offset", "value").write.parquet(f"{out}/quarantine")
    calls = (read_table(spark, data_dir, "call_logs").select(*CALL_FIELDS)
             .unionByName(parsed.where(F.col("status") == "ok").select(*CALL_FIELDS)))
    busiest_hours(calls).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def station_traffic_forecast(spark: SparkSession, data_dir: str, day: str = "2026-03-08", history_days: int = 7) -> DataFrame:
    """Per station and hour of ``day`` (UTC), the calls to expect from what had arrived before that day, beside those that came.

    The forecast is a station's mean in that hour over the last ``history_days`` days, or since its first call if that is
    later. Deliveries shrink to one row for each station and hour of the day in one aggregate. Stations of which nothing had
    arrived have no rows.
    """
    midnight = F.unix_millis(F.lit(day).cast("timestamp"))
    rows = read_table(spark, data_dir, "call_logs").select("seq", "sid", "call_time", "ingest_ts").distinct()
    hour = F.floor(F.col("call_time") / HOUR_MS) - F.floor(midnight / HOUR_MS)
    known = F.unix_millis("ingest_ts") < midnight
    past = known & hour.between(-24 * history_days, -1)
    hourly = rows.groupBy("sid", F.pmod(hour, F.lit(24)).alias("hour")).agg(
        F.count_if(past).alias("known"), F.count_if(hour.between(0, 23)).alias("calls"), F.max(known).alias("seen"),
        F.min(F.when(past, hour)).alias("first"))
    stations = (hourly.groupBy("sid").agg(F.ceil(-F.min("first") / 24).alias("days"), F.max("seen").alias("seen")).where("seen")
                      .select("sid", "days", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour")))
    return stations.join(hourly, ["sid", "hour"], "left").select(
        "sid", millis_to_ts(midnight + F.col("hour") * HOUR_MS).alias("hour_start"),
        F.coalesce(F.col("known") / F.col("days"), F.lit(0.0)).alias("forecast"), F.coalesce("calls", F.lit(0)).alias("calls"))
