"""Jobs that write to sinks or go through a catalog, returning what the target holds afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.session import scratch_dir
from eventflow.sinks.files import read_lines, write_call_lines, write_hourly_call_lines
from eventflow.sources.catalog import (SESSION_CATALOG, attach_catalog, list_catalog, register_external_table,
                                       select_from_catalog)
from eventflow.sources.tables import call_deliveries, table_path

CALLS_DATABASE = "station_db"


def rolling_call_file_sink(spark: SparkSession, data_dir: str, max_file_bytes: int = 1 << 30) -> DataFrame:
    """Write the call deliveries as text lines to rolling part files, then read the lines back."""
    out = scratch_dir(spark, "call-lines")
    write_call_lines(call_deliveries(spark, data_dir), out, max_file_bytes=max_file_bytes)
    return read_lines(spark, out).select(F.col("value").alias("line"))


def hourly_call_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the call deliveries as text lines into hourly folders of processing time, then read them back.
    ``eventflow.streaming.calls.archive_stream`` is the streaming form with a checkpoint."""
    out = scratch_dir(spark, "call-archive")
    write_hourly_call_lines(call_deliveries(spark, data_dir), out)
    return read_lines(spark, out).select("bucket", F.col("value").alias("line"))


def catalog_table_select(spark: SparkSession, data_dir: str, database: str = CALLS_DATABASE,
                         catalog: str = SESSION_CATALOG, catalog_class: str | None = None,
                         catalog_options: dict | None = None) -> DataFrame:
    """Register the call table in a database of a named catalog, switch to it and select ``seq`` by table name.

    With ``catalog_class`` (an Iceberg ``SparkCatalog``, say) and its options, the catalog is configured first; the
    default is the session's own one."""
    if catalog_class:
        attach_catalog(spark, catalog, catalog_class, catalog_options)
    register_external_table(spark, database, "call_logs", table_path(data_dir, "call_logs"), catalog=catalog, replace=True)
    return select_from_catalog(spark, catalog, database, "call_logs", "seq")


def catalog_listing(spark: SparkSession, data_dir: str, database: str = CALLS_DATABASE) -> DataFrame:
    """The catalog's databases, the database's tables and the call table's schema, as one listing with a
    ``section`` column."""
    register_external_table(spark, database, "call_logs", table_path(data_dir, "call_logs"), replace=True)
    parts = list_catalog(spark, SESSION_CATALOG, database, "call_logs")
    dbs = parts["databases"].select(F.lit("database").alias("section"), F.col("namespace").alias("name"),
                                    F.lit(None).cast("string").alias("detail"))
    tables = parts["tables"].select(F.lit("table").alias("section"), F.col("tableName").alias("name"),
                                    F.col("namespace").alias("detail"))
    schema = parts["schema"].select(F.lit("column").alias("section"), F.col("col_name").alias("name"),
                                    F.col("data_type").alias("detail"))
    return dbs.unionByName(tables).unionByName(schema)
