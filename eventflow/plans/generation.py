"""Synthetic load-test tables with the layout of the given call and request tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from eventflow.sources.generators import generate_calls, generate_requests
from eventflow.sources.tables import read_table


def _conform(generated: DataFrame, template: DataFrame) -> DataFrame:
    """Select and cast the generated columns to the template table's names and types."""
    types = dict(template.dtypes)
    return generated.select(*[F.col(c).cast(types[c]).alias(c) for c in generated.columns if c in types])


def synthetic_call_generation(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 7,
                              start_ms: int = 1_772_409_600_000) -> DataFrame:
    """A seeded synthetic call table shaped like ``call_logs``."""
    template = read_table(spark, data_dir, "call_logs").select("seq", "sid", "call_out", "call_in", "call_type",
                                                              "call_time", "duration")
    return _conform(generate_calls(spark, n, seed, start_ms), template)


def synthetic_request_generation(spark: SparkSession, data_dir: str, n: int = 100_000, seed: int = 7,
                                 start_ms: int = 1_772_409_600_000, rate: int = 100) -> DataFrame:
    """A seeded synthetic request table shaped like ``request_logs``."""
    template = read_table(spark, data_dir, "request_logs")
    return _conform(generate_requests(spark, n, seed, start_ms, rate), template)
