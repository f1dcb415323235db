"""Mixing sources to target weights by balanced sampling with the cube method.

A source that is to give r times its size is taken floor(r) times whole; the rest is a sample in which every document has
the same inclusion probability. The cube method draws that sample so that its token and document totals stay at what the
probabilities promise: while more units are undecided than there are totals to hold, some direction leaves all totals as
they are, and moving along it decides at least one unit. Documents go through this in groups of bounded size; the two or
so that stay undecided in each group meet in new groups. In a source's last group a dozen units are kept back for the
landing, where the choice that comes nearest to both totals is taken.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventflow.llm.storage import saved

#: Units that one task balances at a time.
GROUP_UNITS = 4096
#: Word separators, as in ``eventflow.llm.exact_dedup``.
WORD = r"[^\x20\x09-\x0D]+"
_SURE = 1e-9


def cube_flight(chance: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 while their sum and their size-weighted sum stay the same.

    Up to two values stay between 0 and 1. Each step takes three undecided units, finds the direction in which both sums
    stand still, and goes one way or the other, with probabilities that keep every unit's expectation. Large units come
    first, so that those left over are small.
    """
    chance, random = chance.astype(float), np.random.default_rng(seed)
    held: list[int] = []
    for unit in np.lexsort((random.random(len(chance)), -size)).tolist():
        if not _SURE < chance[unit] < 1 - _SURE:
            continue
        held.append(unit)
        if len(held) < 3:
            continue
        a, b, c = (float(size[i]) for i in held)
        way = (b - c, c - a, a - b) if not a == b == c else (1.0, -1.0, 0.0)
        now = [float(chance[i]) for i in held]
        up = min((1 - p) / w if w > 0 else -p / w for p, w in zip(now, way, strict=True) if w)
        down = min(p / w if w > 0 else (p - 1) / w for p, w in zip(now, way, strict=True) if w)
        step = up if random.random() * (up + down) < down else -down
        for i, p, w in zip(held, now, way, strict=True):
            chance[i] = p + step * w
        held = [i for i in held if _SURE < chance[i] < 1 - _SURE]
    return np.where(chance < _SURE, 0.0, np.where(chance > 1 - _SURE, 1.0, chance))


def land(chance: np.ndarray, size: np.ndarray, seed: int, kept_back: int = 12) -> np.ndarray:
    """Decide all units: the cube method for most, then the best of all choices for some ``kept_back`` of all sizes and
    those that the cube method leaves."""
    open_ = np.flatnonzero((chance > _SURE) & (chance < 1 - _SURE))
    by_size = open_[np.argsort(size[open_], kind="stable")]
    last = by_size[np.linspace(0, len(by_size) - 1, kept_back).astype(int)] if len(by_size) > kept_back else by_size
    made = chance.astype(float)
    rest = np.setdiff1d(np.arange(len(chance)), last)
    made[rest] = cube_flight(chance[rest], size[rest], seed)
    last = np.flatnonzero((made > _SURE) & (made < 1 - _SURE))
    choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
    off = np.abs(choices @ size[last] - made[last] @ size[last]) + np.abs(choices.sum(1) - made[last].sum())
    made[last] = choices[off.argmin()]
    return np.round(made)


def source_targets(sizes: dict[str | None, int], weights: list[float], most: float) -> dict[str | None, float]:
    """Share the total size among sources by weight, with no source above ``most`` times its own size.

    Weights repeat over the sources in code point order, null last. What a capped source can't take is shared again by
    weight among the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = float(sum(sizes.values())), set(order), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > most * sizes[s]}
        for s in full or open_:
            target[s] = most * sizes[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    return target


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 11) -> DataFrame:
    """How many times to take each document so that sources reach their target sizes (in words).

    Returns one row for each row of ``docs``: doc_id, source, size, source_size, target (its source's) and copies. Null
    texts have size 0. Rows that agree in doc_id, source and size are decided together. The sample depends only on the
    rows and ``seed``, not on their order or partitions.
    """
    units = saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).groupBy("doc_id", "source", "size").agg(
        F.count("*").alias("rows")), "units")
    by_source = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"))
    share = _targets(by_source, weights, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    units = units.join(share, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")
    units = units.withColumns({"whole": F.floor(ratio), "chance": ratio - F.floor(ratio)})
    decided = _decide(units.select("doc_id", "source", "size", "rows", "chance"), seed)
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in ("doc_id", "source", "size")]
    copies = (F.col("whole") + F.col("taken")).cast("long").alias("copies")
    return units.join(decided, same[0] & same[1] & same[2]).select(
        "doc_id", "source", "size", "source_size", "target", copies,
        F.explode(F.sequence(F.lit(1), "rows")).alias("row")).drop("row")


def _targets(by_source: DataFrame, weights: list[float], most: float) -> DataFrame:
    """``source_targets`` as a table. Only one row for each source comes to the driver."""
    spark = by_source.sparkSession
    rows = by_source.collect()
    sizes = {r["source"]: r["source_size"] for r in rows}
    made = [(s, sizes[s], float(t)) for s, t in source_targets(sizes, weights, most).items()]
    return spark.createDataFrame(made, "target_source string, source_size long, target double")


def _decide(units: DataFrame, seed: int) -> DataFrame:
    """Column ``taken`` (0 or 1) for every unit, by as many rounds of the cube method as the number of units needs."""

    columns = units.columns

    def balance(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "ascending"), ("doc_id", "ascending"), ("rows", "ascending")])
        weight = rows["size"].to_numpy() * rows["rows"].to_numpy()
        decide = land if last else cube_flight
        chance = decide(rows["chance"].to_numpy(), weight, seed + rows["part"][0].as_py())
        return rows.select(columns[:-1]).append_column("chance", pa.array(chance))

    done, left, level, last = [], units, 0, False
    while not last:
        largest = left.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        parts = max(1, math.ceil(largest / GROUP_UNITS))
        last = parts == 1
        part = F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + level)), F.lit(parts)).alias("part")
        out = saved(left.select("*", part).groupBy("source", "part").applyInArrow(balance, units.schema), "balanced")
        done.append(out.where("chance in (0, 1)"))
        left, level = out.where("chance not in (0, 1)"), level + 1
    return reduce(DataFrame.union, done).select(
        F.col("doc_id").alias("of_doc_id"), F.col("source").alias("of_source"), F.col("size").alias("of_size"),
        F.col("chance").cast("int").alias("taken"))


def sampled(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 11) -> DataFrame:
    """The rows of ``docs``, each as often as ``mix`` takes it."""
    size, source, doc = "mix_size", "mix_source", "mix_doc_id"
    plan = mix(docs, weights, most, seed).where("copies > 0").select(
        F.col("doc_id").alias(doc), F.col("source").alias(source), F.col("size").alias(size), "copies").distinct()
    sized = docs.withColumn(size, word_count(F.col("text")))
    same = F.col("doc_id").eqNullSafe(F.col(doc)) & F.col("source").eqNullSafe(F.col(source))
    rows = sized.alias("d").join(plan.alias("p"), same & (F.col(f"d.{size}") == F.col(f"p.{size}")))
    return rows.select("d.*", F.explode(F.sequence(F.lit(1), F.col("p.copies").cast("int"))).alias("mix_copy")).select(docs.columns)
