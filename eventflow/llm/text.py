"""Vectorised word handling on the UTF-8 bytes of Arrow text columns, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes handled at a time; the working arrays take about 50 bytes for each.
CHUNK_BYTES = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_set(*parts: int | range) -> np.ndarray:
    """A table of 256 flags, set for the given byte values."""
    flags = np.zeros(256, bool)
    for part in parts:
        flags[np.atleast_1d(part)] = True
    return flags


#: Bytes of words that white space separates (tab to carriage return, and space).
NOT_SPACE = ~byte_set(range(0x09, 0x0E), 0x20)


@dataclass(frozen=True)
class Texts:
    """Consecutive rows of a text column: their bytes, and where each row starts (one entry more than rows)."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


@dataclass(frozen=True)
class Words:
    """Words in order: first byte, end byte (exclusive), and row."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray

    def per_row(self, rows: int) -> np.ndarray:
        return np.bincount(self.row, minlength=rows)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (first row, texts). Null counts as empty.

    A row is never cut, so a longer text makes a run of its own.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, starts, values = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else \
        np.zeros(1, np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def split_words(texts: Texts, word_bytes: np.ndarray = NOT_SPACE, cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of ``word_bytes`` in every row; no word crosses rows, nor the given byte positions ``cuts``."""
    inside = word_bytes[texts.data]
    border = np.zeros(len(inside) + 1, bool)
    border[texts.offsets] = True
    if cuts is not None:
        border[cuts] = True
    start, end = border[:-1].copy(), border[1:].copy()
    start[1:] |= ~inside[:-1]
    end[:-1] |= ~inside[1:]
    first = np.flatnonzero(inside & start)
    return Words(first, np.flatnonzero(inside & end) + 1, np.searchsorted(texts.offsets, first, "right") - 1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span: differences of one running polynomial sum, so cost doesn't grow with overlap."""
    powers = np.full(len(data) + 1, _ODD)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    powers = np.full(len(data) + 1, _ODD_INVERSE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    return mixed((sums[end] - sums[start]) * powers[start] + (end - start).astype(np.uint64))


def word_hash(word: str) -> int:
    """What ``span_hashes`` gives for one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])
