"""Reports about single phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.functions.timefmt import millis_to_ts
from eventflow.operators.scan import Running, balanced_blocks, running_aggregates
from eventflow.session import scratch_dir
from eventflow.sources.tables import read_table


def cloned_number_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest periods in which a caller's number talks at two or more stations at once, with each station it was busy at
    meanwhile: a sign of a cloned SIM card. Calls of no time or more than a day are left out.

    Running sums over the starts and ends of calls tell where a number is busy, then at how many stations, and then how many
    alerts have begun. They are blocked by time, so one number with a large share of all calls spreads over tasks. Each call
    reads off the alerts it touches at its own start and end.
    """
    raw = (read_table(spark, data_dir, "call_logs")
           .where((F.col("call_type") == "success") & F.col("call_out").isNotNull() & F.col("duration").between(1, 86_400))
           .select("call_out", "sid", F.col("call_time").alias("at"), (F.col("call_time") + F.col("duration") * 1000).alias("until")))
    block, out, calls = balanced_blocks(raw, "at"), scratch_dir(spark, "cloned-numbers"), raw.distinct()

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    ends = F.explode(F.array(F.struct("at", F.lit(1).alias("more")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("more"))))
    edges = (calls.select("call_out", "sid", ends.alias("edge")).groupBy("call_out", "sid", "edge.at").agg(F.sum("edge.more").alias("more")))
    busy = running_aggregates(edges, ["call_out", "sid"], ["at"], block, [Running("calls", "sum", "more")])
    turns = (F.col("calls") > 0).cast("int") - (F.col("calls") > F.col("more")).cast("int")
    moments = stored(busy.groupBy("call_out", "at").agg(F.sum(turns).alias("more")), "moments")
    several = running_aggregates(moments, ["call_out"], ["at"], block, [Running("stations", "sum", "more")])
    now, before = F.col("stations") >= 2, F.col("stations") - F.col("more") >= 2
    marked = stored(several.select("call_out", "at", now.alias("on"), (now & ~before).cast("int").alias("begins"), (now != before).alias("turns")), "marked")
    timeline = stored(running_aggregates(marked, ["call_out"], ["at"], block, [Running("alert", "sum", "begins")]), "timeline")

    alerts = timeline.where("turns").groupBy("call_out", "alert").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    first = timeline.select("call_out", "at", (F.col("alert") + F.when(F.col("on"), 0).otherwise(1)).alias("from_alert"))
    last = timeline.select("call_out", F.col("at").alias("until"), (F.col("alert") - F.col("begins")).alias("to_alert"))
    touched = (calls.join(first, ["call_out", "at"]).join(last, ["call_out", "until"]).where("from_alert <= to_alert")
               .select("call_out", "sid", F.explode(F.sequence("from_alert", "to_alert")).alias("alert")).distinct())
    return touched.join(alerts, ["call_out", "alert"]).select(
        "call_out", millis_to_ts(F.col("first")).alias("alert_from"), millis_to_ts(F.col("last")).alias("alert_until"), "sid")
