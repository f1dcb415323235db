"""Importance resampling: draw the documents whose word sequences are likelier in a target collection than in the corpus.

Every run of one to three words is a feature, and features are counted in hashed buckets. A bucket's gain compares its
share in the target with its share in the corpus; a document weighs the sum of its features' gains. With Gumbel noise added
to the weights, the highest scores are a sample without replacement in proportion to the importance weights.

A text is first reduced to words between single spaces. One overlapped scan then finds, at every word, the span of up to
three words that starts there. The CRC of a span passes through those of its shorter starts, so all features of a word cost
one walk along its span.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, functions as F

from eventflow.llm.storage import saved
from eventflow.llm.text import Texts, text_chunks
from eventflow.operators.scan import Running, balanced_blocks, running_aggregates

BUCKETS = 10_000
#: Spans found at a time.
BLOCK = 1 << 17
#: Spans over so many bytes are hashed one by one.
LONG_SPAN = 256

_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: Up to three words; the space before each marks its left border.
_SPAN = regex.compile(rb"(?: [^ \n]+){1,3}(?![^ \n])")


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def span_crcs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """CRC-32 of every span and of its parts up to each space inside: (span number, crc) in no fixed order."""
    size = end - start
    for i in np.flatnonzero(size > LONG_SPAN).tolist():
        text, crc = data[start[i]:end[i]].tobytes(), 0
        made = [crc := zlib.crc32(part, crc) for part in regex.findall(rb"^[^ ]+| [^ ]+", text)]
        yield np.full(len(made), i), np.array(made, np.uint32)
    size = np.where(size > LONG_SPAN, 0, size).astype(np.uint16)
    order = np.argsort(LONG_SPAN - size, kind="stable")
    longer = len(size) - np.cumsum(np.bincount(size, minlength=LONG_SPAN + 1))  # spans of more than k bytes
    order = order[:longer[0]]
    at, state = start[order], np.full(len(order), 0xFFFFFFFF, np.uint32)
    for k in range(LONG_SPAN):
        live = longer[k]
        if not live:
            break
        byte = data[at[:live] + k]
        border = np.flatnonzero(byte == 32)
        yield order[border], ~state[border]
        now = state[:live]
        state[:live] = _CRC[(now ^ byte) & np.uint32(255)] ^ (now >> np.uint32(8))
    yield order, ~state


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of every row, and the row, bucket and count of every bucket that a row's features fall in."""
    raw = texts.data.tobytes()
    rows = [b" " + b" ".join(raw[a:b].translate(_CLEAN).split()) for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
    first = np.cumsum([0, *(len(r) + 1 for r in rows)])
    joined = b"\n".join(rows)
    data, words = np.frombuffer(joined, np.uint8), np.zeros(texts.rows, np.int64)
    found, keys, counts = _SPAN.finditer(joined, overlapped=True), np.zeros(0, np.int64), np.zeros(0, np.int64)
    while len(spans := np.fromiter(chain.from_iterable(m.span() for m in islice(found, BLOCK)), np.int64).reshape(-1, 2) + [1, 0]):
        row = np.searchsorted(first, spans[:, 0], "right") - 1
        words += np.bincount(row, minlength=texts.rows)
        made = [row[i] * BUCKETS + crc % np.uint32(BUCKETS) for i, crc in span_crcs(data, spans[:, 0], spans[:, 1])]
        new, times = np.unique(np.concatenate(made), return_counts=True)
        keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
        counts = np.bincount(at, np.concatenate([counts, times]), len(keys)).astype(np.int64)
    return words, keys // BUCKETS, keys % BUCKETS, counts


def features(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of ``docs``, n_words, n_features, and the filled ``buckets`` (unsigned 16-bit) of every text with
    their ``counts`` (unsigned 32-bit), both little-endian. A null text has no words."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column(0)):
                words, row, bucket, count = text_features(texts)
                border = np.searchsorted(row, np.arange(texts.rows + 1))
                bucket, count = bucket.astype("<u2"), count.astype("<u4")
                parts = list(zip(border[:-1], border[1:], strict=True))
                total = np.bincount(row, count, texts.rows).astype(np.int64)
                yield pa.record_batch([
                    *[c.slice(first, texts.rows) for c in batch.columns[1:]], pa.array(words), pa.array(total),
                    pa.array([bucket[a:b].tobytes() for a, b in parts], pa.binary()),
                    pa.array([count[a:b].tobytes() for a, b in parts], pa.binary())],
                    [*keep, "n_words", "n_features", "buckets", "counts"])

    kept = "".join(f"`{k}` {docs.schema[k].dataType.simpleString()}, " for k in keep)
    return docs.select(F.col("text").alias("text_to_scan"), *keep).mapInArrow(
        measure, f"{kept}n_words long, n_features long, buckets binary, counts binary")


def bucket_totals(measured: DataFrame) -> np.ndarray:
    """How many features of all rows fall in each bucket; every task adds up its rows first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            bucket = np.frombuffer(b"".join(batch.column("buckets").to_pylist()), "<u2")
            count = np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<u4")
            total += np.bincount(bucket, count, BUCKETS).astype(np.int64)
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = measured.select("buckets", "counts").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    s, t = corpus.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise of a key, in thousandths and rounded down; the same key and seed always give the same."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Score all documents by their likeness to ``target`` (column text) and draw ``percent`` of those with enough words.

    Returns doc_id, n_features, weight, score and rank: 1, 2, 3... among the drawn in order of falling score (ties to the
    smaller doc_id), null for the others. Null and empty texts have no features and weight 0. Repeated rows are documents of
    their own with equal scores; a null doc_id draws its noise as empty text and comes first among ties. An empty table gives
    an empty result, and an empty target favours rare features. Other columns are not read. Texts are scanned once; one row
    of features is kept for each document, at most one entry a bucket however long the text.
    """
    measured = saved(features(docs, "doc_id"), "features")
    gains = bucket_gains(bucket_totals(measured), bucket_totals(features(target)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, counts = batch.column("buckets").to_pylist(), batch.column("counts").to_pylist()
            weight = [int(gains[np.frombuffer(b, "<u2")] @ np.frombuffer(c, "<u4").astype(np.int64))
                      for b, c in zip(buckets, counts, strict=True)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), batch.column("n_features"),
                                   pa.array(weight, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = measured.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long").withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed)).withColumn("place", -F.col("score"))
    scored = saved(scored, "scores")
    enough = F.col("n_words") >= least_words
    draws = scored.where(enough).count() * percent // 100
    ranked = running_aggregates(scored, [], ["place", "doc_id"], balanced_blocks(scored, "place"),
                                [Running("rank", "count", F.when(enough, 1))])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(enough & (F.col("rank") <= draws), F.col("rank")).alias("rank"))
