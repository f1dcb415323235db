"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the document's shingle hashes. To find all fingerprints that differ
in at most r bits, every bit position gets a non-zero vector of r + 1 bits, and every non-zero vector v of that length
makes one table: its mask keeps the positions whose vector has an odd number of ones in common with v. For r differing
positions there is always a v orthogonal to all their vectors, so such a pair agrees on that table's mask: no pair within
the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.storage import one_row_each, saved, widened

BITS = 64
#: Shingles hashed at a time, which bounds the memory that a long text takes.
BLOCK = 1 << 16
#: Buckets up to this size are compared pair by pair, several at once; larger ones are searched from node to node.
SMALL_BUCKET = 64


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text over word shingles, repeats included; A-Z count as lower case. No word: zero."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # of bytes: only A-Z and the ASCII white space
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    stops = ends[shingle_words - 1:] or ends[-1:]
    starts = [0, *(e + 1 for e in ends)]
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(stops), BLOCK):
        spans = map(line.__getitem__, map(slice, starts[i:i + BLOCK], stops[i:i + BLOCK]))
        hashes = np.fromiter(map(xxh64_intdigest, spans, repeat(seed)), "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 5, name: str = "fingerprint") -> DataFrame:
    """All columns of ``docs``, and the fingerprint of the text as a (signed) long."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            made = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield batch.append_column(name, pa.array(made.view(np.int64)))

    return docs.mapInArrow(add, widened(docs, name, "long"))


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which at least one is zero on any ``radius`` positions (signed 64-bit values)."""
    top = 1 << (radius + 1)
    made = [sum(1 << i for i in range(bits) if ((i % (top - 1) + 1) & v).bit_count() % 2) for v in range(1, top)]
    return [m - (1 << 64) if m >> 63 else m for m in made]


def _bucket_links(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever in a bucket is connected by pairs within the radius, without listing all pairs."""
    while values.size:
        queue, values = [values[0]], values[1:]
        while queue and values.size:
            near = np.bitwise_count(values ^ queue[-1]) <= radius
            at, found, values = queue.pop(), values[near], values[~near]
            yield np.full(len(found), at), found
            queue.extend(found)


def _links(bucket: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``bucket``."""
    borders = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1], [True]]))
    sizes = np.diff(borders)
    found = [(values[:0], values[:0])]
    for i in np.flatnonzero(sizes > SMALL_BUCKET):
        found += _bucket_links(values[borders[i]:borders[i + 1]], radius)
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    bucket, values = np.repeat(np.arange(len(sizes)), sizes)[small], values[small]
    for step in range(1, SMALL_BUCKET):
        together = np.flatnonzero(bucket[step:] == bucket[:-step])
        if not together.size:
            break
        a, b = values[together], values[together + step]
        near = np.bitwise_count(a ^ b) <= radius
        found.append((a[near], b[near]))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the distinct longs in column ``fingerprint`` that differ in at most ``radius`` bits.

    The links connect every such pair, directly or through others. A task holds one bucket of distinct fingerprints at a
    time, 8 bytes each, however many documents share them.
    """
    masks = covering_masks(radius)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):  # the last bucket of a batch may go on in the next one
            if batch is not None:
                held = np.concatenate([held, np.stack([batch.column(i).to_numpy() for i in range(3)])], axis=1)
            ended = np.flatnonzero((held[:2] != held[:2, -1:]).any(0))
            done = held.shape[1] if batch is None else int(ended[-1]) + 1 if len(ended) else 0
            if not done:
                continue
            (table, key, value), held = held[:, :done], held[:, done:]
            change = np.concatenate([[True], (table[1:] != table[:-1]) | (key[1:] != key[:-1])])
            a, b = _links(np.cumsum(change), value, radius)
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    tables = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("lsh_table", "lsh_key")
    rows = values.select("fingerprint").distinct().select(tables, "fingerprint")
    rows = rows.select(F.col("lsh_table").cast("long"), "lsh_key", "fingerprint")
    return rows.repartition("lsh_table", "lsh_key").sortWithinPartitions("lsh_table", "lsh_key").mapInArrow(
        search, "a long, b long").distinct()


def near_duplicates(prints: DataFrame, radius: int = 3) -> DataFrame:
    """One row for each distinct ``fingerprint`` of ``prints``: its component, and the smallest doc_id in that.

    Documents are linked when their fingerprints differ in at most ``radius`` bits, and a component is whatever such links
    connect. ``prints`` has doc_id and fingerprint (see ``fingerprints``). Null ids count as larger than any other; a
    component without other ids gets a null component_id. Texts without words share the fingerprint zero. Returns
    fingerprint, component (one of its fingerprints) and component_id.
    """
    values = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = connected_components(near_links(values, radius))
    rooted = values.join(roots, values["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("component"))
    return rooted.join(rooted.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select(
        "fingerprint", "component", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 5, radius: int = 3) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their near-duplicate component, one row for each component."""
    name = "simhash_fingerprint"
    marked = saved(fingerprints(docs, shingle_words, name), "marked")
    groups = near_duplicates(marked.select("doc_id", F.col(name).alias("fingerprint")), radius)
    groups = groups.toDF(name, "simhash_component", "simhash_first")
    kept = marked.join(groups, name).where(F.col("doc_id").eqNullSafe(F.col("simhash_first")))
    return one_row_each(kept, ["simhash_component"], docs.columns)
