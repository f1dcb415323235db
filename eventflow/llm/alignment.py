"""Which tokens of two tokenizers stand for the same bytes, counted over a whole corpus.

A byte-level tokenizer (A) and a sentence-piece tokenizer (B) cut the same text differently. Where tokens of both end at the
same byte, the text falls into groups, and all A-B token pairs within a group are linked. A pair counts the documents that
hold it linked, and the best partners of an A token are those with its highest count.

Counting is external. Documents are aligned in chunks of bounded size. A chunk's pairs, each with its number of documents,
are dealt by A token to partitions, in compressed runs sorted by A token and then B token. Each partition merges its runs with
a heap: equal pairs meet and add up, and after the last pair of an A token its highest count is known. The totals go back to
each run in the run's own order, so a chunk needs no keys to look up what its documents hold. A token that is everywhere
costs one entry for each chunk and partner.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.storage import saved
from eventflow.llm.text import text_chunks

#: Text bytes aligned at a time, and text bytes for each partition of pairs.
CHUNK_BYTES, PART_BYTES = 2 << 20, 512 << 20
#: Words whose alignment a task remembers.
CACHED_WORDS = 150_000
#: Values of a run that go back in one row.
RUN_BLOCK = 1 << 15

#: From a space up to the next one that follows a character; no token of either kind reaches over such a border.
_UNIT = re.compile(r" (?:[^ ]+|(?<=\s) +| +\Z)*")
_AWKWARD = re.compile(r"\s |\A | \Z")
_BORDER = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level tokenizers split texts before they merge bytes.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_COLUMNS = ["doc_id", "chunk", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times", "part", "run"]


def word_units(text: str) -> list[str]:
    """Cut a text, before which a space is thought, at spaces after a character; each unit lacks its first space."""
    if _AWKWARD.search(text):
        return [u[1:] for u in _UNIT.findall(" " + text)]
    return text.split(" ")


def text_parts(text: str, size: int = 1 << 20) -> Iterator[str]:
    """Parts of about ``size`` characters, cut at single spaces between characters; those spaces are left out."""
    at = 0
    while border := _BORDER.search(text, at + size):
        yield text[at:border.start()]
        at = border.end()
    yield text[at:]


def byte_characters() -> dict[str, int]:
    """The byte for which each character of a byte-level token stands: printable ones for themselves, the rest from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}


def byte_encoder(path: str):
    """The tokenizer of a byte-level BPE file whose ids follow the order of its merges; special tokens are left out."""
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if all(c in byte_of for c in token)}
    special = {bytes(token, "utf-8") for token in vocabulary if token.startswith("<|")}
    return Encoding("byte-level", pat_str=_WORD_PATTERN, mergeable_ranks={t: i for t, i in ranks.items() if t not in special}, special_tokens={})


class Aligner:
    """Token groups of words under both tokenizers; each distinct word is aligned once."""

    def __init__(self, byte_path: str, piece_path: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = byte_encoder(byte_path), SentencePieceProcessor(model_file=piece_path)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_a = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.bytes_a[self.a.encode_single_token(token)] = token
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_a, self.length_b = (np.array([len(t) for t in b]) for b in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str | None] = []  # None: a tokenizer doesn't give the word's bytes back
        self.sizes, self.links, self.pairs = np.zeros((0, 3), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def learn(self, words: Iterable[str]) -> None:
        """Align the words that are new: their token groups as text, their sizes (A and B tokens, groups) and linked pairs."""
        new = [w for w in dict.fromkeys(words) if w not in self.number]
        if not new:
            return
        made_a, made_b = [self.a.encode_ordinary(" " + w) for w in new], self.b.encode(new, num_threads=1)
        lost = set()
        for i, (word, a, b) in enumerate(zip(new, made_a, made_b, strict=True)):
            raw = b" " + word.encode()
            if b"".join([self.bytes_b[t] for t in b]) != raw or b"".join([self.bytes_a[t] for t in a]) != raw:
                made_a[i], made_b[i] = [], []
                lost.add(i)
        (a, word_a), (b, word_b) = _flat(made_a), _flat(made_b)
        end_a, end_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        common = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(common, end_a), np.searchsorted(common, end_b)
        in_b = np.bincount(group_b, minlength=len(common))
        partners = in_b[group_a]
        pairs = np.repeat(a, partners) << 32 | b[_spread((np.cumsum(in_b) - in_b)[group_a], partners)]
        groups = np.bincount(word_a[np.searchsorted(group_a, np.arange(len(common)))], minlength=len(new))
        sizes = np.stack([np.bincount(word_a, minlength=len(new)), np.bincount(word_b, minlength=len(new)), groups], axis=1)
        # all tokens by group, A before B; what follows a token depends on what comes next
        place = np.concatenate([2 * group_a, 2 * group_b + 1])
        order = np.argsort(place, kind="stable")
        place, word = place[order], np.concatenate([word_a, word_b])[order]
        follows = np.where(place[1:] == place[:-1], 0, np.where(place[1:] // 2 == place[:-1] // 2, 1, np.where(word[1:] == word[:-1], 2, 3)))
        marks = [",|;\n"[i] for i in follows.tolist()] + [""]
        text = "".join(itertools.chain.from_iterable(zip(map(str, np.concatenate([a, b])[order].tolist()), marks, strict=False)))
        texts = iter(text.split("\n"))
        self.number.update(zip(new, itertools.count(len(self.groups))))
        self.groups += [None if i in lost else next(texts) for i in range(len(new))]
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, np.bincount(np.repeat(word_a, partners), minlength=len(new))])
        self.pairs = np.concatenate([self.pairs, pairs])


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All items, and which list each is from."""
    return (np.fromiter(itertools.chain.from_iterable(lists), np.int64), np.repeat(np.arange(len(lists)), [len(x) for x in lists]))


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of consecutive ranges."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


@functools.lru_cache(1)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One for each worker process, so that what it has learned serves all tasks."""
    return Aligner(byte_path, piece_path)


def aligned_texts(aligner: Aligner, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Word numbers of all texts, the text of each, and the digests of their groups.

    A text whose bytes a tokenizer doesn't give back has no words and an empty digest.
    """
    digests, numbers, lost = [hashlib.sha256() for _ in texts], [[] for _ in texts], {i for i, t in enumerate(texts) if not t}

    def parts() -> Iterator[tuple[int, str]]:
        for row, text in enumerate(texts):
            try:
                yield from ((row, part) for part in text_parts(text.decode()) if row not in lost)
            except UnicodeDecodeError:
                lost.add(row)

    held, waiting = 0, []
    for row, part in itertools.chain(parts(), [(-1, "")]):
        if row < 0 or held > CHUNK_BYTES:
            aligner.learn(itertools.chain.from_iterable(words for _, words in waiting))
            for at, words in waiting:
                found = [aligner.number[w] for w in words]
                groups = [aligner.groups[n] for n in found]
                if None in groups:
                    lost.add(at)
                else:
                    digests[at].update((";" * bool(numbers[at]) + ";".join(groups)).encode())
                    numbers[at].append(np.array(found))
            held, waiting = 0, []
        if row >= 0:
            held += len(part)
            waiting.append((row, word_units(part)))
    kept = [np.concatenate([np.zeros(0, np.int64), *n]) if i not in lost else np.zeros(0, np.int64) for i, n in enumerate(numbers)]
    return (np.concatenate(kept), np.repeat(np.arange(len(texts)), [len(k) for k in kept]),
            ["" if i in lost else d.hexdigest() for i, d in enumerate(digests)])


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, parts: int) -> DataFrame:
    """Align all texts. A row is either a document, with its pairs as positions in its chunk's runs (in order of ``part``), or
    one sorted run of a chunk: zstd-compressed entries of pair and number of documents, 8 bytes each."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, chunks = _aligner(byte_path, piece_path), itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for first, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
                if len(aligner.groups) > CACHED_WORDS:
                    aligner.forget()
                raw = [texts.data[a:b].tobytes() for a, b in zip(texts.offsets[:-1], texts.offsets[1:], strict=True)]
                words, rows, digests = aligned_texts(aligner, raw)
                del raw
                sizes, links, pairs = aligner.sizes, aligner.links, aligner.pairs
                starts = np.cumsum(links) - links
                used = np.unique(words)
                places = _spread(starts[used], links[used])
                known = np.unique(pairs[places])
                known = known[np.lexsort((known, (known >> 32) % parts))]
                order = np.argsort(known)
                place = np.zeros(len(pairs), np.int64)
                place[places] = order[np.searchsorted(known, pairs[places], sorter=order)]
                held, times = np.unique(np.repeat(rows, links[words]) * max(1, len(known)) + place[_spread(starts[words], links[words])],
                                        return_counts=True)
                row, held = np.divmod(held, max(1, len(known)))
                border = np.searchsorted(row, np.arange(texts.rows + 1))
                cut = list(zip(border[:-1], border[1:], strict=True))
                chunk, totals = next(chunks), [np.bincount(rows, s[words], texts.rows).astype(np.int64) for s in (*sizes.T, links)]
                yield pa.record_batch([
                    batch.column("doc_id").slice(first, texts.rows), pa.array([chunk] * texts.rows, pa.int64()), *map(pa.array, totals),
                    pa.array(digests), pa.array([held[a:b].astype("<u4").tobytes() for a, b in cut], pa.binary()),
                    pa.array([times[a:b].astype("<u4").tobytes() for a, b in cut], pa.binary()),
                    pa.nulls(texts.rows, pa.int32()), pa.nulls(texts.rows, pa.binary())], _COLUMNS)
                entries = np.stack([known, np.bincount(held, minlength=len(known)).astype(np.uint64)], axis=1).astype("<u8")
                part, at = np.unique((known >> 32) % parts, return_index=True)
                runs = [zstandard.compress(e.tobytes(), 3) for e in np.split(entries, at[1:])] if len(part) else []
                yield pa.record_batch([
                    pa.nulls(len(runs), batch.schema.field("doc_id").type), pa.array([chunk] * len(runs), pa.int64()),
                    *[pa.nulls(len(runs), pa.int64())] * 4, pa.nulls(len(runs), pa.string()), *[pa.nulls(len(runs), pa.binary())] * 2,
                    pa.array(part.astype(np.int32)), pa.array(runs, pa.binary())], _COLUMNS)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(align, (
        f"doc_id {kind}, chunk long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, "
        "times binary, part int, run binary"))


def _entries(run: bytes, number: int, block: int) -> Iterator[tuple[int, int, int]]:
    """The entries of a run in order, decompressed a block at a time."""
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while data := reader.read(16 * block):
            for pair, n in np.frombuffer(data, "<u8").reshape(-1, 2).tolist():
                yield pair, number, n


def merged_runs(runs: list[bytes]) -> Iterator[tuple[int, int, int, bool]]:
    """For every entry of the sorted runs: run number, A token, the pair's total, and whether no pair of the token has more."""
    block = max(64, (1 << 22) // max(1, len(runs)))
    merged = heapq.merge(*[_entries(r, i, block) for i, r in enumerate(runs)])
    for token, entries in itertools.groupby(merged, lambda e: e[0] >> 32):
        pairs = []
        for _, same in itertools.groupby(entries, lambda e: e[0]):
            holders = [(e[1], e[2]) for e in same]
            pairs.append((sum(n for _, n in holders), [number for number, _ in holders]))
        best = max(total for total, _ in pairs)
        for total, holders in pairs:
            for number in holders:
                yield number, token, total, total == best


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    chunks, part = table["chunk"].to_pylist(), table["part"][0].as_py()
    values, sent = [array("q") for _ in chunks], [0] * len(chunks)

    def block(number: int) -> pa.RecordBatch:
        made, values[number] = values[number], array("q")
        sent[number] += 1
        return pa.record_batch([pa.array([x], t) for x, t in zip(
            (chunks[number], part, sent[number], made.tobytes()), (pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)],
            ["chunk", "part", "block", "totals"])

    for number, _, total, best in merged_runs(table["run"].to_pylist()):
        values[number].append(2 * total + best)
        if len(values[number]) == RUN_BLOCK:
            yield block(number)
    for number, left in enumerate(values):
        if left:
            yield block(number)


def _finish(docs: pa.Table, totals: pa.Table) -> pa.Table:
    totals = totals.sort_by([("part", "ascending"), ("block", "ascending")])
    total, best = np.divmod(np.frombuffer(b"".join(totals["totals"].to_pylist()), "<i8"), 2)
    n_best, count_sum = [], []
    for pairs, times in zip(docs["pairs"].to_pylist(), docs["times"].to_pylist(), strict=True):
        pairs, times = np.frombuffer(pairs, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
        n_best.append(int(best[pairs] @ times))
        count_sum.append(int(total[pairs] @ times))
    return docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column(
        "count_sum", pa.array(count_sum, pa.int64())).append_column("groups_sha256", docs["groups_sha256"])


def align_corpus(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align all texts under both tokenizers and weigh each document's links by corpus-wide counts.

    A sees a space and the text, B adds that space itself; special tokens are ordinary text. Returns doc_id, n_a and n_b
    (tokens), n_groups, n_links (linked token occurrences), n_best (links whose count is the highest of their A token, ties
    included), count_sum (the counts of all links) and groups_sha256, over groups as ``a1,a2|b1;a3|b2,b3``. Null and empty
    texts, and those whose bytes a tokenizer doesn't give back (a lower one eighth block, invalid UTF-8), have no tokens:
    zeros and an empty digest. Repeated rows count as documents of their own. An empty table gives an empty result. Other
    columns are not read.
    """
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    aligned = saved(align_documents(docs, byte_path, piece_path, max(8, min(1 << 14, size // PART_BYTES))), "aligned")
    totals = aligned.where("run is not null").select("chunk", "part", "run").groupBy("part").applyInArrow(
        _count_runs, "chunk long, part int, block int, totals binary")
    kind = docs.schema["doc_id"].dataType.simpleString()
    documents = aligned.where("run is null").drop("part", "run")
    return documents.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(_finish, (
        f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
