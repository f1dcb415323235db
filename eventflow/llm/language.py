"""Language identification of mixed-language texts.

The scripts that a text's words are written in narrow down the languages that each word may belong to. Every word gets a
score for each of those from its character sequences, and a Viterbi pass over the words, with a penalty for each switch of
language, labels spans. The language with the most letters in its spans is the document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.text import Texts, Words, byte_set, mixed, split_words, text_chunks

#: Documents that the model learns from, at most.
TRAINING_ROWS = 20_000
#: Slots of hashed character sequences, each of 2 to 4 bytes of a word with a space at both ends.
SLOTS = 1 << 15
SEQUENCES = (2, 3, 4)
SWITCH_PENALTY = 8.0
#: First code points of Unicode blocks, and the script of the letters from there to the next entry.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
           (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"),
           (0x0E80, "other"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"),
           (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
           (0xAC00, "hangul"), (0xD800, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x32000, "other")]
_STARTS = np.array([s for s, _ in SCRIPTS])
_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_NAMES.index(name) for _, name in SCRIPTS])
#: Bytes of words: ASCII letters and all that UTF-8 writes in several bytes.
_LETTERS = byte_set(range(65, 91), range(97, 123), range(128, 256))


def word_scripts(data: np.ndarray, words: Words) -> np.ndarray:
    """The script of each word's first character."""
    lead = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.int64)
    a, b, c, d = (lead[words.start + i] for i in range(4))
    code = np.where(a < 0x80, a, np.where(a < 0xE0, (a & 31) << 6 | b & 63, np.where(
        a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, (a & 7) << 18 | (b & 63) << 12 | (c & 63) << 6 | d & 63)))
    return _SCRIPT[np.searchsorted(_STARTS, code, "right") - 1]


def sequences(data: np.ndarray, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each sequence length: the word and the slot of every character sequence."""
    size = words.end - words.start + 2
    first = np.cumsum(size) - size
    padded = np.full(int(size.sum()), 32, np.uint64)
    inside = np.ones(len(padded), bool)
    inside[first] = inside[first + size - 1] = False
    owner = np.repeat(np.arange(len(size)), size)
    padded[inside] = data[np.repeat(words.start - first - 1, size)[inside] + np.flatnonzero(inside)]
    for n in SEQUENCES:
        code = np.full(max(0, len(padded) - n + 1), n, np.uint64)
        for i in range(n):
            code = code << np.uint64(8) | padded[i:len(padded) - n + 1 + i]
        whole = owner[:len(code)] == owner[n - 1:]
        yield owner[:len(code)][whole], (mixed(code[whole]) % np.uint64(SLOTS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Log-probabilities by language: of character sequences, and of scripts (minus infinity: never seen)."""

    names: list[str]
    sequence: np.ndarray
    script: np.ndarray

    def word_scores(self, data: np.ndarray, words: Words) -> np.ndarray:
        """One line a word, one column a language; languages never seen in the word's script are out of the running,
        unless no language is."""
        made = np.zeros((len(words.start), len(self.names)))
        for word, slot in sequences(data, words):
            for k, scores in enumerate(self.sequence):
                made[:, k] += np.bincount(word, scores[slot], len(made))
        allowed = np.isfinite(self.script).T
        allowed[~allowed.any(1)] = True
        return np.where(allowed[word_scripts(data, words)], made, -1e9)


def best_path(scores: np.ndarray, rows: np.ndarray, penalty: float) -> np.ndarray:
    """The language of every word that makes each row's sum of scores, less a penalty for each switch, largest.

    ``rows`` ascends. All rows advance together, the longest ones last alone. Ties go to staying, then to the first name.
    """
    sizes = np.bincount(rows) if len(rows) else np.zeros(0, int)
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], starts[order]
    alive = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), "right")
    before = np.zeros(scores.shape, np.int16)  # the language of the word before, for each language of this one
    best = np.zeros((len(sizes), scores.shape[1]))
    own = np.arange(scores.shape[1])
    for step, n in enumerate(alive):
        at, now = starts[:n] + step, best[:n]
        top = now.argmax(1)
        switched = now[np.arange(n), top][:, None] - penalty
        stay = now >= switched
        before[at] = np.where(stay, own, top[:, None])
        best[:n] = np.where(stay, now, switched) + scores[at]
    path, state = np.zeros(len(scores), np.int64), best.argmax(1)
    for step in range(len(alive) - 1, -1, -1):
        n = alive[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = before[at, state[:n]]
    return path


def lowered(texts: Texts) -> Texts:
    """The texts in lower case, each on its own, as some letters then take more or fewer bytes."""
    data, borders = texts.data.tobytes(), texts.offsets.tolist()
    made = [data[a:b].decode().lower().encode() for a, b in zip(borders, borders[1:])]
    return Texts(np.frombuffer(b"".join(made), np.uint8), np.cumsum([0, *map(len, made)]))


def label(texts: Texts, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> tuple[Words, np.ndarray, np.ndarray]:
    """Words, the language of each, and the share of letters that each row has in each language."""
    texts = lowered(texts)
    words = split_words(texts, _LETTERS)
    path = best_path(model.word_scores(texts.data, words), words.row, penalty)
    count = len(model.names)
    letters = np.bincount(words.row * count + path, words.end - words.start, texts.rows * count).reshape(-1, count)
    return words, path, letters / np.maximum(1, letters.sum(1))[:, None]


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the text and ``lang`` of at most ``rows`` documents, chosen by a hash of their id.

    Character sequences are counted where the texts are. A table of languages by slots comes to the driver.
    """
    known = docs.where("lang is not null and text is not null")
    total = known.count()
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < 1_000_003 * min(1.0, rows / max(1, total)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names: dict[str, int] = {}
        slots, width = np.zeros((0, SLOTS + len(_NAMES))), SLOTS + len(_NAMES)
        for batch in batches:
            lang = np.array([names.setdefault(x, len(names)) for x in batch.column("lang").to_pylist()], np.int64)
            slots = np.vstack([slots, np.zeros((len(names) - len(slots), width))])
            for first, texts in text_chunks(batch.column("text")):
                texts = lowered(texts)
                data, words = texts.data, split_words(texts, _LETTERS)
                of = lang[first + words.row] * width
                for word, slot in sequences(data, words):
                    slots += np.bincount(of[word] + slot, minlength=slots.size).reshape(slots.shape)
                slots += np.bincount(of + SLOTS + word_scripts(data, words), minlength=slots.size).reshape(slots.shape)
        for name, i in names.items():
            found = np.flatnonzero(slots[i])
            yield pa.record_batch([pa.array([name] * len(found), pa.string()), pa.array(found), pa.array(slots[i][found])],
                                  ["lang", "slot", "n"])

    table = chosen.select("text", "lang").mapInArrow(count, "lang string, slot long, n double").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toArrow()
    names = sorted(set(table["lang"].to_pylist())) or ["und"]
    counts = np.zeros((len(names), SLOTS + len(_NAMES)))
    counts[[names.index(x) for x in table["lang"].to_pylist()], table["slot"].to_numpy()] = table["n"].to_numpy()
    sequence, script = counts[:, :SLOTS] + 0.5, counts[:, SLOTS:]
    with np.errstate(divide="ignore"):
        seen = np.log(np.where(script > 0.001 * script.sum(1, keepdims=True), script, 0))
    return LanguageModel(names, np.log(sequence / sequence.sum(1, keepdims=True)), seen)


def with_language(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score (the share of letters in that language) and spans (language, first word, words) of every
    row. Texts that are null or have no letter are ``und`` with score 0 and no spans."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(model.names, object)
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                words, path, share = label(texts, model, penalty)
                part = batch.slice(first, texts.rows)
                lettered = np.array(part.column("lettered").to_pylist(), bool)
                change = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (words.row[1:] != words.row[:-1])])[:len(path)])
                change = change[lettered[words.row[change]]]
                row = words.row[change]
                starts = change - np.searchsorted(words.row, row)
                last = np.append(row[1:] != row[:-1], True)[:len(row)]
                ends = np.where(last, np.searchsorted(words.row, row, "right") - np.searchsorted(words.row, row), np.append(starts[1:], 0)[:len(row)])
                spans = pa.StructArray.from_arrays([pa.array(names[path[change]], pa.string()), pa.array(starts, pa.int64()),
                                                    pa.array(ends - starts, pa.int64())], ["lang", "first_word", "words"])
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(np.where(lettered, names[share.argmax(1)], "und"), pa.string()),
                    pa.array(np.where(lettered, share.max(1), 0.0)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(texts.rows + 1)), pa.int32()), spans)],
                    ["doc_id", "lang_pred", "score", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(
        add, f"doc_id {kind}, lang_pred string, score double, spans array<struct<lang string, first_word long, words long>>")
