"""Document quality by a factorisation machine over hashed words, text structure and metadata.

The score of a document with features x is b + w·x + the sum over all pairs i < j of (v_i·v_j) x_i x_j. The pair term is
half of |sum of v_i x_i|² - sum of |v_i|² x_i², so a document costs as much as it has features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from eventflow.llm.storage import widened
from eventflow.llm.text import Texts, byte_set, lower_ascii, span_hashes, split_words, text_chunks

#: Feature slots of hashed words.
WORD_SLOTS = 1 << 14
#: Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 8_000
FACTORS = 8
#: Text bytes handled at a time: the working arrays take about 70 bytes for each, in every Python worker of an executor.
CHUNK_BYTES = 1 << 19
STRUCTURE = ["letters", "capitals", "digits", "white space", "sentence marks", "other marks", "distinct words",
             "words equal to the last", "word length", "log of words", "log of line length"]
_CLASSES = [byte_set(range(65, 91), range(97, 123), range(128, 256)), byte_set(range(65, 91)), byte_set(range(48, 58)),
            byte_set(range(9, 14), 32), byte_set(*b".,;:?'\"-()"), byte_set(*b"!#$%&*+/<=>@[\\]^_`{|}~")]


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Structure statistics (one line a row), and the row and slot of every distinct hashed word."""
    words = split_words(texts)
    hashes = span_hashes(lower_ascii(texts.data), words.start, words.end)
    slot = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
    both = np.unique(words.row * WORD_SLOTS + slot)
    row, slot = both // WORD_SLOTS, both % WORD_SLOTS
    rows = texts.rows
    size, count = np.maximum(1, np.diff(texts.offsets)), np.maximum(1, words.per_row(rows))
    sums = [np.concatenate([[0], np.cumsum(c[texts.data])]) for c in _CLASSES]
    shares = [(s[texts.offsets[1:]] - s[texts.offsets[:-1]]) / size for s in sums]
    again = words.row[1:][(hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])]
    lines = np.concatenate([[0], np.cumsum(texts.data == 10)])[texts.offsets]
    shares += [np.bincount(row, minlength=rows) / count, np.bincount(again, minlength=rows) / count,
               size / count / 10, np.log1p(words.per_row(rows)) / 10, np.log1p(size / (np.diff(lines) + 1)) / 10]
    return np.stack(shares, axis=1), row, slot


@dataclass
class FactorisationMachine:
    """Weights by feature: hashed words first, then the dense features, which are scaled by ``mean`` and ``spread``."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray
    mean: np.ndarray
    spread: np.ndarray

    def margin(self, dense: np.ndarray, row: np.ndarray, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Scores before the logistic function, the factor sums, the words' value in each row, and the scaled dense part."""
        rows = len(dense)
        value = 1 / np.sqrt(np.maximum(1, np.bincount(row, minlength=rows)))
        dense = np.clip((dense - self.mean) / self.spread, -8, 8)
        words, total = len(self.weight) - dense.shape[1], np.zeros((rows, self.factor.shape[1]))
        squares = np.zeros(rows)
        for k, f in enumerate(self.factor.T):
            total[:, k] = np.bincount(row, f[slot], rows) * value
        squares += np.bincount(row, (self.factor ** 2).sum(1)[slot], rows) * value ** 2
        total += dense @ self.factor[words:]
        squares += dense ** 2 @ (self.factor[words:] ** 2).sum(1)
        linear = np.bincount(row, self.weight[slot], rows) * value + dense @ self.weight[words:]
        return self.bias + linear + ((total ** 2).sum(1) - squares) / 2, total, value, dense

    def score(self, dense: np.ndarray, row: np.ndarray, slot: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(dense, row, slot)[0], -30, 30)))


def fit(dense: np.ndarray, row: np.ndarray, slot: np.ndarray, label: np.ndarray, passes: int = 30, batch: int = 500,
        rate: float = 0.05, decay: float = 1e-4, seed: int = 3) -> FactorisationMachine:
    """Fit on labelled rows by adaptive gradient steps on the logistic loss; ``row`` must ascend.

    Without rows, or with one kind of label only, every score comes near the share of label 1 (a half without rows).
    """
    random, width = np.random.default_rng(seed), dense.shape[1]
    size = WORD_SLOTS + width
    prior = (label.sum() + 1) / (len(label) + 2)
    model = FactorisationMachine(float(np.log(prior / (1 - prior))), np.zeros(size), random.normal(0, 0.02, (size, FACTORS)),
                                 dense.mean(0) if len(dense) else np.zeros(width), (dense.std(0) if len(dense) else np.zeros(width)) + 1e-3)
    if len(set(label.tolist())) < 2:
        model.factor[:] = 0
        return model
    seen_w, seen_v = np.full(size, 1e-8), np.full((size, FACTORS), 1e-8)
    borders = np.searchsorted(row, np.arange(len(dense) + 1))
    for _ in range(passes):
        order = random.permutation(len(dense))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            counts = borders[part + 1] - borders[part]
            inside = np.repeat(np.arange(len(part)), counts)
            slots = slot[np.repeat(borders[part] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())]
            margin, total, value, x = model.margin(dense[part], inside, slots)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[part]) / len(part)
            model.bias -= rate * error.sum()
            pull = (error * value)[inside]
            grad_w = np.concatenate([np.bincount(slots, pull, WORD_SLOTS), error @ x])
            own = np.concatenate([np.bincount(slots, pull * value[inside], WORD_SLOTS), error @ x ** 2])
            grad_v = np.stack([np.concatenate([np.bincount(slots, pull * total[inside, k], WORD_SLOTS),
                                               (error * total[:, k]) @ x]) for k in range(FACTORS)], axis=1) - own[:, None] * model.factor
            grad_w += decay * model.weight
            grad_v += decay * model.factor
            seen_w += grad_w ** 2
            seen_v += grad_v ** 2
            model.weight -= rate * grad_w / np.sqrt(seen_w)
            model.factor -= rate / 4 * grad_v / np.sqrt(seen_v)
    return model


def _all_features(batch: pa.RecordBatch, metadata: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    extra = np.stack([np.zeros(batch.num_rows), *[np.log1p(np.maximum(0, np.nan_to_num(batch.column(m).cast(
        pa.float64(), safe=False).fill_null(0).to_numpy(zero_copy_only=False)))) for m in metadata]], axis=1)[:, 1:]
    for first, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
        dense, row, slot = features(texts)
        yield first, np.hstack([dense, extra[first:first + len(dense)]]), row, slot


def train(docs: DataFrame, labels: DataFrame, metadata: list[str], rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and label (0 or 1); rows with a null in either are left out. Features are computed where the
    texts are; only the features of the bounded sample come to the driver.
    """
    chosen = labels.where("doc_id is not null and label is not null").select("doc_id", F.col("label").cast("double")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "label").limit(rows)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, dense, row, slot in _all_features(batch, metadata):
                borders = np.searchsorted(row, np.arange(len(dense) + 1))
                yield pa.record_batch([
                    batch.column("doc_id").slice(first, len(dense)), batch.column("label").slice(first, len(dense)),
                    pa.array([d.tobytes() for d in dense], pa.binary()),
                    pa.array([slot[a:b].astype("<u2").tobytes() for a, b in zip(borders[:-1], borders[1:], strict=True)], pa.binary())],
                    ["doc_id", "label", "dense", "slots"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    sample = docs.select("doc_id", "text", *metadata).join(F.broadcast(chosen), "doc_id").mapInArrow(
        measure, f"doc_id {kind}, label double, dense binary, slots binary").toArrow().sort_by(
        [("doc_id", "ascending"), ("slots", "ascending"), ("label", "ascending")])
    width = len(STRUCTURE) + len(metadata)
    dense = np.frombuffer(b"".join(sample["dense"].to_pylist())).reshape(-1, width)
    slots = [np.frombuffer(s, "<u2") for s in sample["slots"].to_pylist()]
    row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    return fit(dense, row, np.concatenate([np.zeros(0, np.int64), *slots]).astype(np.int64), sample["label"].to_numpy())


def with_score(docs: DataFrame, model: FactorisationMachine, metadata: list[str], name: str = "score") -> DataFrame:
    """All columns of ``docs`` and the probability of label 1, for every text; null counts as empty.

    Rows go back in small batches as soon as they are scored, so that Spark doesn't hold a large one twice.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, dense, row, slot in _all_features(batch, metadata):
                yield batch.slice(first, len(dense)).append_column(name, pa.array(model.score(dense, row, slot)))

    return docs.mapInArrow(add, widened(docs, name, "double"))


def crc_fold(key: Column | str, folds: int) -> Column:
    """A stable fold number from the CRC-32 of a key written as text (null: fold null)."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")) if isinstance(key, str) else key, F.lit(folds))
