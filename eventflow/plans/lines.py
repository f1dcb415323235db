"""Jobs over raw call-log lines (``call_log_lines``) and jobs merging several feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.functions.parsing import parse_call_lines
from eventflow.operators import transforms
from eventflow.schemas import CALL_FIELDS
from eventflow.session import view_name
from eventflow.sources.tables import call_deliveries, read_table, request_deliveries


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_call_lines(read_table(spark, data_dir, "call_log_lines"), keep=["offset", "path"])


def call_log_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line parsed and validated: typed fields and status ``ok``, or nulls and ``rejected``."""
    return parsed_lines(spark, data_dir).select("offset", *CALL_FIELDS, "status")


def ingest_call_lines(spark: SparkSession, lines: DataFrame, calls_out: str, quarantine_out: str) -> dict:
    """Write ok lines to a typed call table and rejected lines (offset, path, value) to a quarantine folder;
    return the counts of ok and rejected lines. The parse runs once; both outputs read the cached result."""
    parsed = parse_call_lines(lines, keep=["offset", "path", "value"]).persist()
    try:
        parsed.where(F.col("status") == "ok").select("offset", *CALL_FIELDS) \
              .write.mode("overwrite").parquet(calls_out)
        parsed.where(F.col("status") == "rejected").select("offset", "path", "value") \
              .write.mode("overwrite").parquet(quarantine_out)
        counts = {r["status"]: r["n"] for r in parsed.groupBy("status").agg(F.count("*").alias("n")).collect()}
    finally:
        parsed.unpersist()
    return {"ok": counts.get("ok", 0), "rejected": counts.get("rejected", 0)}


def stream_view_positive_duration(spark: SparkSession, data_dir: str, view: str | None = None) -> DataFrame:
    """Parsed ok lines registered as a view, then ``duration > 0`` selected by SQL (batch form; the
    streaming form is ``eventflow.plans.streams.positive_duration_view_stream``)."""
    view = view or view_name("parsed_calls")
    parsed_lines(spark, data_dir).where(F.col("status") == "ok").drop("status", "path") \
        .createOrReplaceTempView(view)
    return spark.sql(f"SELECT offset, {', '.join(CALL_FIELDS)} FROM {view} WHERE duration > 0")


def union_call_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed call deliveries and parsed ok CSV lines merged into one feed, duplicates kept."""
    lines = parsed_lines(spark, data_dir).where(F.col("status") == "ok")
    return transforms.union_feeds({"call_logs": call_deliveries(spark, data_dir, "seq", *CALL_FIELDS),
                                   "call_log_lines": lines},
                                  CALL_FIELDS)


def co_map_calls_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and requests mapped to one (source, seq, key, value) type and merged."""
    return transforms.co_map(
        call_deliveries(spark, data_dir, "sid", "duration"), request_deliveries(spark, data_dir, "api", "cost_time"),
        [F.lit("call").alias("source"), "seq", F.col("sid").alias("key"), F.col("duration").alias("value")],
        [F.lit("request").alias("source"), "seq", F.col("api").alias("key"),
         F.col("cost_time").cast("long").alias("value")])
