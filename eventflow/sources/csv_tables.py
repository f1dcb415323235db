"""Declared tables: typed, headerless CSV call-log tables over files (batch or stream), and DDL views.

The schema is always declared, never inferred. Empty CSV fields read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventflow.schemas import CALL_RECORD

CALL_TABLE_DDL = ("sid STRING, call_out STRING, call_in STRING, call_type STRING, "
                  "call_time BIGINT, duration BIGINT")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def declare_csv_table_sql(spark: SparkSession, name: str, path: str, columns_ddl: str = CALL_TABLE_DDL) -> None:
    """Declare a headerless CSV table in SQL DDL (a temporary view over the files at ``path``)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({columns_ddl}) USING csv "
              f"OPTIONS (path '{path}', header 'false', mode 'PERMISSIVE')")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType = CALL_RECORD,
                   streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a headerless CSV table with a fixed schema, as a batch or as a stream over new files."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(schema).option("header", "false").option("mode", "PERMISSIVE")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def declare_csv_table(spark: SparkSession, name: str, path: str, schema: T.StructType = CALL_RECORD,
                      streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Declare the table from a schema object and register it under ``name`` (batch or streaming view)."""
    df = read_csv_table(spark, path, schema, streaming, max_files_per_trigger)
    df.createOrReplaceTempView(name)
    return df


def declare_parquet_table(spark: SparkSession, name: str, path: str, schema: T.StructType) -> None:
    """Declare a Parquet table with an explicit column list in SQL DDL (a temporary view)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({_ddl(schema)}) USING parquet "
              f"OPTIONS (path '{path}')")
