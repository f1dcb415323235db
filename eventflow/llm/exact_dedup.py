"""Exact deduplication of documents in batches against immutable snapshots.

A snapshot holds one entry for each distinct text of the batches before it, and a static binary fuse filter for every
bucket of entries: about nine bits for each, which tell whether a digest may be in the bucket. The digests of a new batch
are grouped among themselves and screened by the filters. Those that no filter knows are new texts and are not joined
with the snapshot at all; the others join its exact buckets, where all bytes of the digest and the text length must agree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventflow.llm.storage import one_row_each, saved, widened
from eventflow.llm.text import mixed

#: White space that counts as one space when texts are compared.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Entries for each filter.
FILTER_KEYS = 1 << 16


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def with_digests(docs: DataFrame) -> DataFrame:
    """Add ``digest`` (SHA-256 of the normalised text in UTF-8, 32 bytes) and ``digest_bytes`` (its length)."""
    text = normalised(F.col("text"))
    return docs.withColumns({"digest": F.unhex(F.sha2(text.cast("binary"), 256)), "digest_bytes": F.octet_length(text)})


def _slots(keys: np.ndarray, seed: int, segment: int, segments: int) -> np.ndarray:
    """Three slots for each key in three neighbouring segments."""
    h = mixed(keys ^ mixed(np.uint64(seed) + np.zeros(1, np.uint64)))
    first = (h >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
    inside = np.stack([h, h >> np.uint64(21), mixed(h)]) & np.uint64(segment - 1)
    return ((first + np.arange(3, dtype=np.uint64)[:, None]) * np.uint64(segment) + inside).astype(np.int64)


def _marks(keys: np.ndarray) -> np.ndarray:
    return (mixed(keys + np.uint64(0x9E3779B97F4A7C15)) & np.uint64(0xFF)).astype(np.uint8)


def build_filter(keys: np.ndarray) -> tuple[int, int, bytes]:
    """A binary fuse filter of distinct 64-bit keys: seed, segment length, and one byte for each slot.

    A key's mark is the exclusive or of its three slots. Slots are filled in the reverse order of peeling: keys that are
    alone in some slot are taken off, which leaves others alone, until none is left. Keys taken off in one pass don't
    depend on each other, so a pass is a few array operations. If keys remain, another seed is tried.
    """
    segment = 1 << max(2, int(np.log(max(2, len(keys))) / np.log(3.33) + 2.25))
    room = len(keys) * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(3, len(keys))))
    segments = max(1, int(np.ceil(room / segment)) - 2)
    for seed in range(1000):
        slots = _slots(keys, seed, segment, segments)
        size = (segments + 2) * segment
        count = np.bincount(slots.ravel(), minlength=size)
        owner = np.zeros(size, np.int64)  # exclusive or of the keys in a slot: the key itself where there is one
        for row in slots:
            np.bitwise_xor.at(owner, row, np.arange(len(keys)))
        passes, left = [], len(keys)
        alone = np.flatnonzero(count == 1)
        while alone.size:
            taken, first = np.unique(owner[alone], return_index=True)
            passes.append((taken, alone[first]))
            left -= len(taken)
            touched = slots[:, taken]
            for row in touched:
                np.subtract.at(count, row, 1)
                np.bitwise_xor.at(owner, row, taken)
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if not left:
            table, marks = np.zeros(size, np.uint8), _marks(keys)
            for taken, slot in reversed(passes):
                table[slot] = 0
                table[slot] = marks[taken] ^ np.bitwise_xor.reduce(table[slots[:, taken]], axis=0)
            return seed, segment, table.tobytes()
    raise ValueError("no seed separates the keys; they must be distinct")


def may_contain(filter_: tuple[int, int, bytes], keys: np.ndarray) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 others."""
    seed, segment, table = filter_
    slots = _slots(keys, seed, segment, len(table) // segment - 2)
    return np.bitwise_xor.reduce(np.frombuffer(table, np.uint8)[slots], axis=0) == _marks(keys)


def _keys(table: pa.Table) -> np.ndarray:
    return table.column("key").to_numpy().view(np.uint64)


def grouped(digests: DataFrame) -> DataFrame:
    """One row for each distinct text: digest, digest_bytes, keep_id (smallest doc_id) and group_size."""
    return digests.groupBy("digest", "digest_bytes").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def _key() -> Column:
    return F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long").alias("key")


def snapshot_filters(snapshot: DataFrame, buckets: int) -> DataFrame:
    """The filters of a snapshot (see ``grouped``): bucket, seed, segment and slots."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        seed, segment, slots = build_filter(_keys(table))
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "seed": pa.array([seed], pa.int64()),
                         "segment": pa.array([segment], pa.int64()), "slots": pa.array([slots], pa.binary())})

    keys = snapshot.select(_key()).distinct()
    return keys.withColumn("bucket", F.pmod("key", F.lit(buckets))).groupBy("bucket").applyInArrow(
        build, "bucket long, seed long, segment long, slots binary")


def screened(batch: DataFrame, filters: DataFrame, buckets: int) -> DataFrame:
    """``batch`` (see ``grouped``) with ``known``: false if no snapshot entry can have the digest."""

    def screen(left: pa.Table, right: pa.Table) -> pa.Table:
        known = np.zeros(left.num_rows, bool)
        if right.num_rows and left.num_rows:
            row = right.to_pylist()[0]
            known = may_contain((row["seed"], row["segment"], row["slots"]), _keys(left))
        return left.select(columns).append_column("known", pa.array(known))

    columns = batch.columns
    keyed = batch.select("*", _key()).withColumn("bucket", F.pmod("key", F.lit(buckets)))
    return keyed.groupBy("bucket").cogroup(filters.groupBy("bucket")).applyInArrow(
        screen, widened(batch, "known", "boolean"))


def add_batch(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """The snapshot after ``snapshot`` and a new batch of digests (see ``with_digests``), as a new table.

    A text keeps the smallest doc_id over both, and its group sizes add up.
    """
    entries = snapshot.count()
    buckets = max(1, -(-entries // FILTER_KEYS))
    new = saved(screened(grouped(batch), snapshot_filters(snapshot, buckets), buckets), "screened")
    keys = ["digest", "digest_bytes"]
    seen = new.where("known").select(*keys, F.col("keep_id").alias("new_id"), F.col("group_size").alias("new_size"))
    merged = snapshot.join(seen, keys, "full").select(
        *keys, F.least("keep_id", "new_id").alias("keep_id"),
        (F.coalesce("group_size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("group_size"))
    return saved(merged.union(new.where("not known").select(merged.columns)), "snapshot")


def deduplicate(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Every row of ``docs`` with the text group it belongs to.

    Texts are equal when they are identical after each run of white space becomes one space; null counts as empty. The
    corpus is taken in ``batches`` parts, each screened against the snapshot of those before. Returns doc_id, digest,
    keep_id (the smallest doc_id of the group, null only if all are null) and group_size. Repeated rows count each.
    """
    digests = saved(with_digests(docs.select("doc_id", "text")).drop("text"), "digests")
    part = F.pmod(F.xxhash64("doc_id", F.lit("batch")), F.lit(batches))
    snapshot = saved(grouped(digests.where(part == 0)), "snapshot")
    for i in range(1, batches):
        snapshot = add_batch(snapshot, digests.where(part == i))
    return digests.join(snapshot, ["digest", "digest_bytes"]).select("doc_id", "digest", "keep_id", "group_size")


def keep_one_per_text(docs: DataFrame, batches: int = 2) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of their text group, one row for each group."""
    groups = deduplicate(docs, batches).select(F.col("digest").alias("text_digest"), F.col("keep_id").alias("text_keeper")).distinct()
    marked = docs.withColumn("text_digest", F.unhex(F.sha2(normalised(F.col("text")).cast("binary"), 256)))
    kept = marked.join(groups, "text_digest").where(F.col("doc_id").eqNullSafe(F.col("text_keeper")))
    return one_row_each(kept, ["text_digest"], docs.columns)
