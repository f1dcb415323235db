"""Row-level transforms: projections, field flattening, positional renames, routing and stream merging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def flatten_fields(df: DataFrame, id_col: str, fields: list[str]) -> DataFrame:
    """One text row per field and input row: ``id_col``, ``pos`` (0-based, in ``fields`` order), ``value``.

    Numbers become plain decimal text; a null field gives a null value.
    """
    values = F.array(*[F.col(f).cast("string") for f in fields])
    return (df.select(id_col, F.posexplode(values).alias("pos", "value"))
              .withColumn("pos", F.col("pos").cast("int")))


def rename_by_position(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the first ``len(names)`` columns, renamed by position; later columns are dropped."""
    return df.select(*[F.col(c).alias(n) for c, n in zip(df.columns[: len(names)], names)])


def route(df: DataFrame, value: Column, routes: dict[str, str], name: str = "route") -> DataFrame:
    """Add a ``route`` column naming the output each row goes to: ``routes`` maps a value of ``value`` to a
    route name (exact match); rows matching no entry get a null route and go to no side output."""
    expr = None
    for match, target in routes.items():
        expr = (F.when(value == F.lit(match), F.lit(target)) if expr is None
                else expr.when(value == F.lit(match), F.lit(target)))
    return df.withColumn(name, expr if expr is not None else F.lit(None).cast("string"))


def split_routes(df: DataFrame, names: list[str], col: str = "route") -> dict[str, DataFrame]:
    """Each route as its own DataFrame (lazy filters over one plan; cache ``df`` if it is costly)."""
    return {n: df.where(F.col(col) == F.lit(n)).drop(col) for n in names}


def write_routes(df: DataFrame, path: str, col: str = "route", fmt: str = "parquet") -> None:
    """Write every route to its own folder ``path/route=<name>`` in a single pass over ``df``.

    Rows with a null route belong to no output and are not written.
    """
    df.where(F.col(col).isNotNull()).write.mode("overwrite").partitionBy(col).format(fmt).save(path)


def union_feeds(feeds: dict[str, DataFrame], columns: list[str], source_col: str = "source") -> DataFrame:
    """Merge same-typed feeds into one, labelled by source; duplicates are kept."""
    out = None
    for label, feed in feeds.items():
        part = feed.select(F.lit(label).alias(source_col), *columns)
        out = part if out is None else out.unionByName(part)
    return out


def co_map(left: DataFrame, right: DataFrame, left_map: list[Column], right_map: list[Column]) -> DataFrame:
    """Map two differently typed inputs to one type and merge them (``connect`` + co-map)."""
    return left.select(*left_map).unionByName(right.select(*right_map))
