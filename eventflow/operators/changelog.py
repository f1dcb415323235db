"""Changelogs of updating aggregates.

A retract changelog emits, for each new result of a key, a retraction of the previous result
(``is_insert = false``) followed by the new result (``is_insert = true``); a key's first result has no
retraction. An upsert changelog keeps only the new values, and an unchanged result emits nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def retract_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Explode a running count into retract-changelog rows: (false, count - 1) then (true, count), with no
    retraction for the first count."""
    c = F.col(count_col)
    entries = F.when(c == 1, F.array(F.struct(F.lit(True).alias("is_insert"), c.alias("v")))).otherwise(
        F.array(F.struct(F.lit(False).alias("is_insert"), (c - 1).alias("v")),
                F.struct(F.lit(True).alias("is_insert"), c.alias("v"))))
    others = [x for x in df.columns if x != count_col]
    return (df.select(*others, F.explode(entries).alias("_e"))
              .select(*others, F.col("_e.is_insert").alias("is_insert"), F.col("_e.v").alias(count_col)))


def new_maximum_rows(df: DataFrame, value_col: str, prior_max_col: str) -> DataFrame:
    """Rows whose value exceeds the key's earlier maximum, or that are the key's first row."""
    v, p = F.col(value_col), F.col(prior_max_col)
    return df.where(p.isNull() | (v > p))
