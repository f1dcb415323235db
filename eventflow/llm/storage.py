"""Intermediate tables in the shared folder: they cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from eventflow.session import scratch_dir


def widened(df: DataFrame, name: str, kind: str) -> StructType:
    """The schema of ``df`` with one more column."""
    return StructType([*df.schema.fields]).add(name, kind)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back.

    Used where several later steps need the same costly result, so that the texts are read and processed once.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query inside as soon as it ends, not at some later garbage collection."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def one_row_each(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row for each value of ``keys``. Only keys that recur are shuffled with their whole rows; among those the
    row with the smallest hash of all columns stays."""
    counts = rows.groupBy(*keys).agg(F.count("*").alias("rows_of_key"))
    again = counts.where("rows_of_key > 1").select(*[F.col(k).alias(f"again_{k}") for k in keys])
    match = F.lit(True)
    for k in keys:
        match &= F.col(k).eqNullSafe(F.col(f"again_{k}"))
    marked = rows.join(again, match, "left_anti").select(*columns)
    packed = rows.join(again, match, "left_semi").groupBy(*keys).agg(
        F.min_by(F.struct(*columns), F.xxhash64(*columns)).alias("row"))
    return marked.union(packed.select("row.*"))
