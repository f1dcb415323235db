"""Packing documents into token sequences of a fixed length with little padding.

Documents are tokenised, cut into pieces of at most one sequence, and dealt at random to groups of bounded size. Each
group is packed on its own by first-fit decreasing: a tournament tree over the room left in the open sequences finds the
first one that a piece fits in. Documents may be cut, so the emptiest sequences are then dissolved into the gaps of the
others, which leaves less than one sequence of padding in a group.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.text import Texts, byte_set, lower_ascii, span_hashes, split_words, text_chunks

#: Text bytes that a group holds on average; a group's tokens take about as much memory again.
GROUP_BYTES = 8 << 20
#: Text bytes tokenised at a time: the working arrays take many times as much, in every Python worker of an executor.
CHUNK_BYTES = 1 << 19
#: Words whose ids a task remembers.
CACHED_WORDS = 2_000_000
_LETTER = byte_set(range(48, 58), range(65, 91), range(97, 123))
_PUNCTUATION = byte_set(*b".,!$%&*#;:")


class WordTokenizer:
    """Token ids of texts under a tokenizer that splits at white space and between letters and punctuation.

    Words recur, so each distinct one is encoded once: a sorted table of word hashes leads to its ids, and whole chunks
    of text are looked up at a time. It suits tokenizers that lower-case texts and drop white space.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.words, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: Texts) -> list[np.ndarray]:
        """The ids of every row."""
        data = lower_ascii(texts.data)
        cuts = np.flatnonzero(_LETTER[data[:-1]] & _PUNCTUATION[data[1:]] | _PUNCTUATION[data[:-1]] & _LETTER[data[1:]]) + 1
        words = split_words(texts, cuts=cuts)
        hashes, first, which = np.unique(span_hashes(data, words.start, words.end), return_index=True, return_inverse=True)
        if len(self.words) > CACHED_WORDS:
            self._forget()
        new = ~np.isin(hashes, self.words, assume_unique=True)
        if new.any():
            raw = data.tobytes()
            spans = zip(words.start[first[new]].tolist(), words.end[first[new]].tolist(), strict=True)
            self._learn(hashes[new], [raw[a:b] for a, b in spans])
        at = np.searchsorted(self.words, hashes)[which]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        borders = np.concatenate([[0], ends])[np.searchsorted(words.row, np.arange(texts.rows + 1))]
        made = np.split(ids, borders[1:-1])
        for row in self._with_markers(texts):  # special tokens count only as they are written, so case matters there
            text = texts.data[texts.offsets[row]:texts.offsets[row + 1]].tobytes().decode()
            made[row] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return made

    @staticmethod
    def _with_markers(texts: Texts) -> np.ndarray:
        marks = np.flatnonzero((texts.data[:-1] == ord("<")) & (texts.data[1:] == ord("|")))
        return np.unique(np.searchsorted(texts.offsets, marks, "right") - 1)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        made: list[list[int]] = [[]] * len(words)
        rest = []
        for i, word in enumerate(words):
            if word.isalpha():  # of bytes: only ASCII letters, which need no normalising
                made[i] = [t.id for t in self.tokenizer.model.tokenize(word.decode())]
            else:
                rest.append(i)
        for k in range(0, len(rest), 4096):
            part = rest[k:k + 4096]
            out = self.tokenizer.encode([words[i].decode() for i in part], is_pretokenized=True, add_special_tokens=False)
            ids, cut = out.ids, np.searchsorted(np.array(out.word_ids, int), range(len(part) + 1)).tolist()
            for i, a, b in zip(part, cut[:-1], cut[1:], strict=True):
                made[i] = ids[a:b]
        sizes = np.fromiter(map(len, made), np.int64, len(made))
        order = np.argsort(all_words := np.concatenate([self.words, hashes]), kind="stable")
        self.words = all_words[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(made), np.uint32, sizes.sum())])


@functools.lru_cache(1)
def _tokenizer(path: str) -> WordTokenizer:
    """One for each worker process, so that what it has learned serves all tasks."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Tokenise every text, add ``end_id``, and cut the ids into pieces of at most ``length``.

    Returns doc_id, start, doc_tokens and ids (unsigned 32-bit, little-endian). A null or empty text is the end id alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_path)
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                rows, starts, sizes, ids = [], [], [], []
                for row, made in enumerate(tokenizer.encode(texts), first):
                    made = np.append(made, np.uint32(end_id)).astype("<u4").tobytes()
                    for start in range(0, len(made), 4 * length):
                        rows.append(row)
                        starts.append(start // 4)
                        sizes.append(len(made) // 4)
                        ids.append(made[start:start + 4 * length])
                yield pa.record_batch([batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                                       pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
                                      ["doc_id", "start", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, start long, doc_tokens long, ids binary")


def first_fit_decreasing(sizes: np.ndarray, room: int) -> list[list[int]]:
    """Put items, largest first, each into the first bin with room for it; returns the items of every bin.

    The leaves of the tree are bins and each inner node holds the most room below it, so the first fitting bin is found
    in logarithmic time.
    """
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    tree, bins = [room] * (2 * leaves), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if tree[node] < size:
                node += 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        tree[node] -= size
        while node > 1:
            node //= 2
            tree[node] = max(tree[2 * node], tree[2 * node + 1])
    return bins


def fill_gaps(bins: list[list[int]], sizes: np.ndarray, room: int) -> list[list[tuple[int, int, int]]]:
    """Dissolve as many of the emptiest bins as fit into the gaps of the others, cutting items where needed.

    Returns for every bin left its parts: item, first unit of the item, units.
    """
    load = [sum(int(sizes[i]) for i in b) for b in bins]
    order = sorted(range(len(bins)), key=load.__getitem__)
    spare = len(bins) - -(-sum(load) // room)
    kept = [[(i, 0, int(sizes[i])) for i in bins[b]] for b in order[spare:]]
    gaps = [room - load[b] for b in order[spare:]]
    at = 0
    for b in order[:spare]:
        for item in bins[b]:
            start, left = 0, int(sizes[item])
            while left:
                while not gaps[at]:
                    at += 1
                part = min(left, gaps[at])
                kept[at].append((item, start, part))
                gaps[at] -= part
                start, left = start + part, left - part
    return kept


def pack(docs: DataFrame, tokenizer_path: str, end_id: int = 1, length: int = 2048, seed: int = 7) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; one row for each piece of a document.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32, doc_tokens, sequence_id, offset
    (where the piece starts in its sequence) and ids (the piece's tokens, unsigned 32-bit little-endian). Null and empty
    texts are packed as their end id; repeated rows are packed each; an empty table gives no sequence. Columns other
    than doc_id and text are not read.
    """
    texts = docs.select("doc_id", "text")
    total = texts.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    groups = max(1, round(total / GROUP_BYTES))

    def arrange(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        sizes, ids, parts = pc.binary_length(rows["ids"]).to_numpy() // 4, rows["ids"].to_pylist(), []
        group = rows["pack_group"][0].as_py() << 32
        for number, pieces in enumerate(fill_gaps(first_fit_decreasing(sizes, length), sizes, length), group):
            offset = 0
            for item, first, size in pieces:
                made = ids[item][4 * first:4 * (first + size)]
                parts.append((item, first, size, zlib.crc32(made), number, offset, made))
                offset += size
        item, first, size, crc, number, offset, made = zip(*parts, strict=True)
        piece = rows.take(pa.array(item))
        return pa.table([piece["doc_id"], pc.add(piece["start"], pa.array(first, pa.int64())), pa.array(size, pa.int64()),
                         pa.array(crc, pa.int64()), piece["doc_tokens"], pa.array(number, pa.int64()),
                         pa.array(offset, pa.int64()), pa.array(made, pa.binary())], columns)

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = token_pieces(texts, tokenizer_path, end_id, length)
    return pieces.withColumn("pack_group", F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids"), F.lit(groups))).groupBy(
        "pack_group").applyInArrow(arrange, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
                                             "sequence_id long, offset long, ids binary")
