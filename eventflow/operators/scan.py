"""Running (prefix) aggregates per key in a given order, split into blocks so that hot keys spread out.

A plain ``Window.partitionBy(key).orderBy(seq)`` sorts all rows of a key on one task; a key holding a third of
the input then serialises the whole job. Here the order column is cut into blocks (for example
``floor(seq / width)``):

1. aggregate each (key, block): a small table, built with map-side partial aggregation;
2. prefix-aggregate the blocks of each key over that small table (at most one row per block per key);
3. join the block prefixes back on (key, block) and finish with a window partitioned by (key, block).

The wide input is hash-partitioned on (key, block) once; the join and the final window reuse that
partitioning, so the large input is shuffled once and no task holds more than one block of one key. The
block totals are aggregated map-side from the scan, so only partial totals cross the network. With
``distinct_rows`` the replayed copies of a delivery are collapsed inside the (key, block) partitioning
(copies share their order value, hence their block), saving a separate shuffle. The aggregate must be
associative: sum, count, max and min are offered. The block expression must not decrease along the order.

``balanced_blocks`` takes the blocks' borders from quantiles of the order column: a few blocks per core with about equal
rows, however far single values lie off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

_BLK = "_ef_blk"


@dataclass(frozen=True)
class Running:
    """One running aggregate: output column ``name`` = ``kind`` of ``expr`` over the rows of the key up to
    this row in order (``inclusive``) or strictly before it."""

    name: str
    kind: str
    expr: Column | str
    inclusive: bool = True

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


_PARTIAL = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
_PRIOR = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}


def _combine(kind: str, prior: Column, inblock: Column) -> Column:
    if kind == "sum":
        return F.when(prior.isNull() & inblock.isNull(), F.lit(None)).otherwise(
            F.coalesce(prior, F.lit(0)) + F.coalesce(inblock, F.lit(0)))
    if kind == "count":
        return F.coalesce(prior, F.lit(0)) + inblock
    if kind == "max":
        return F.greatest(prior, inblock)
    if kind == "min":
        return F.least(prior, inblock)
    raise ValueError(f"unsupported running aggregate {kind!r}")


def combined_totals(kind: str, earlier: Column, later: Column) -> Column:
    """The total over two groups of rows, either of which may be null for none."""
    return _combine("sum" if kind == "count" else kind, earlier, later)


def key_totals(df: DataFrame, keys: list[str], specs: list[Running]) -> DataFrame:
    """Each key's totals over all its rows: ``keys`` and a column for each spec, by its name."""
    return df.groupBy(*keys).agg(*[_PARTIAL[s.kind](s.column()).alias(s.name) for s in specs])


def block_of(order_col: str, width: int) -> Column:
    """Block number of an integer order column: consecutive ranges of ``width`` order values."""
    return F.floor(F.col(order_col) / F.lit(width)).cast("long")


def with_blocks(df: DataFrame, block: Column, name: str) -> DataFrame:
    """Add the block number as column ``name``.

    It comes out of a generator, so that the optimizer takes it for a value of its own. Where it knows a block's expression, it may
    carry that over a join on the block as a filter on the other side, which lacks the order column, and the query fails.
    """
    return df.select("*", F.explode(F.array(block)).alias(name))


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` into as many parts as ``spark.sql.shuffle.partitions`` says.

    Without a number, adaptive execution merges parts until there is about one for each core. Several sorts and windows follow on
    a part, so a task's memory would then grow with the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def balanced_blocks(df: DataFrame, order_col: str, target_blocks: int | None = None) -> Column:
    """Block expression over an integer order column: ``target_blocks`` ranges (default four per core of the cluster)
    that hold about equally many rows, however unevenly the values are spread.

    The borders are approximate quantiles, found by one small aggregate. Every row finds its block by binary search among
    them. Rows with equal order values share a block.
    """
    blocks = max(2, target_blocks or 4 * df.sparkSession.sparkContext.defaultParallelism)
    borders = df.agg(F.percentile_approx(order_col, [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0]
    return borders_passed(F.col(order_col), sorted(set(borders or [])))


def frequent_values(df: DataFrame, column: str) -> list:
    """The values of ``column`` that have too many rows for one task: more than a block of ``balanced_blocks`` holds.

    One small aggregate counts the frequent values approximately. There can't be more of them than blocks.
    """
    blocks = 4 * df.sparkSession.sparkContext.defaultParallelism
    found = df.agg(F.call_function("approx_top_k", F.col(column), F.lit(2 * blocks), F.lit(min(20 * blocks, 1_000_000))).alias("top"),
                   F.count(column).alias("rows")).first()
    return [top["item"] for top in found["top"] if top["count"] * blocks > found["rows"]]


def borders_passed(value: Column, borders: list[int]) -> Column:
    """How many of the ascending ``borders`` are at most ``value``."""
    if not borders:
        return F.lit(0).cast("long")
    table = F.lit(borders)
    steps = [1 << i for i in reversed(range(len(borders).bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= value, at + step).otherwise(at)).cast("long")


def running_aggregates(df: DataFrame, keys: list[str], order: list[str], block: Column | str | None,
                       specs: list[Running], distinct_rows: bool = False, repartition: bool = True,
                       carried: DataFrame | None = None) -> DataFrame:
    """Add one column per spec holding its running aggregate per ``keys`` along ``order``.

    ``keys`` may be empty for a scan over the whole input (for example a global watermark); the prefix step
    then runs over the block table alone, whose size is bounded by the number of blocks. Key and order values
    must not be null (filter such rows first: a null block joins nothing); ``order`` must be unique within a
    key for a deterministic result.

    ``block`` is a block expression or the name of an existing block column (kept in the output). With ``None``, keys are not
    cut into blocks: for keys that ``frequent_values`` doesn't name, which are cheaper to scan whole
    (``carried`` needs blocks).
    ``distinct_rows`` first collapses identical rows (replayed deliveries). ``repartition=False`` skips the
    hash partitioning when the input is already partitioned on (keys, block column), as after another scan
    with the same keys and block column. ``carried`` has, for keys with earlier rows that are not in ``df``, the totals of
    those: ``keys`` and a column for each spec, by its name. They are joined to the block totals, not to the rows.
    """
    if block is None:
        d = spread(df, *keys) if repartition else df
        so_far = Window.partitionBy(*keys).orderBy(*order)
        return (d.distinct() if distinct_rows else d).withColumns({
            s.name: _PARTIAL[s.kind](s.column()).over(so_far.rowsBetween(
                Window.unboundedPreceding, Window.currentRow if s.inclusive else -1)) for s in specs})
    inputs = {f"_ef_x{i}": s.column() for i, s in enumerate(specs)}
    blk = block if isinstance(block, str) else _BLK
    base = df if isinstance(block, str) else with_blocks(df, block, _BLK)
    group = [*keys, blk]
    # block totals straight from the scan, aggregated map-side; sums and counts see each delivery once
    src = base.withColumns(inputs)
    if distinct_rows and any(s.kind in ("sum", "count") for s in specs):
        src = src.select(*group, *order, *inputs).distinct()
    partial = src.groupBy(*group).agg(*[
        _PARTIAL[s.kind](F.col(f"_ef_x{i}")).alias(f"_ef_p{i}") for i, s in enumerate(specs)])
    d = spread(base, *keys, blk) if repartition else base
    if distinct_rows:
        d = d.distinct()
    d = d.withColumns(inputs)
    prior_w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(blk).rowsBetween(
        Window.unboundedPreceding, -1)
    prior = partial.select(*group, *[
        _PRIOR[s.kind](F.col(f"_ef_p{i}")).over(prior_w).alias(f"_ef_q{i}") for i, s in enumerate(specs)])
    if carried is not None:
        had = carried.select(*keys, *[F.col(s.name).alias(f"_ef_c{i}") for i, s in enumerate(specs)])
        prior = prior.join(had, on=keys, how="left").select(*group, *[
            combined_totals(s.kind, F.col(f"_ef_c{i}"), F.col(f"_ef_q{i}")).alias(f"_ef_q{i}") for i, s in enumerate(specs)])
    joined = d.join(prior, on=group, how="inner")
    inclusive_w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    exclusive_w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumns({
        s.name: _combine(
            s.kind, F.col(f"_ef_q{i}"),
            _PARTIAL[s.kind](F.col(f"_ef_x{i}")).over(inclusive_w if s.inclusive else exclusive_w))
        for i, s in enumerate(specs)})
    drop = [*inputs, *[f"_ef_q{i}" for i in range(len(specs))]] + ([] if isinstance(block, str) else [_BLK])
    return out.drop(*drop)


def row_numbers(df: DataFrame, keys: list[str], order: list[str], block: Column | str, name: str = "rn",
                distinct_rows: bool = False) -> DataFrame:
    """1-based position of each row within its key along ``order``: a blocked running count."""
    return running_aggregates(df, keys, order, block, [Running(name, "count", F.lit(1))], distinct_rows)
