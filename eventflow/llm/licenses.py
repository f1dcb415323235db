"""Licence notices in texts, by a positional index of their rare words.

Every word of the licence templates has an inverse document frequency over the corpus. Each template has postings for its
own rarest words, so many that a text which holds enough of the template has two of them in place, whatever else it holds.
Each match of a word at position p of the text and q of a template votes for that template starting at p - q. Words that
were put in or left out, such as a comment marker on every line, move the starts of what follows, so votes a few words apart
count together. Where two do, the text is aligned with the template, and a licence counts only if its key phrases stand
there, with nothing in between but words that no notice has.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.text import Texts, Words, byte_set, lower_ascii, span_hashes, split_words, text_chunks, word_hash

#: Bytes of words: digits, letters, and all that UTF-8 writes in several bytes.
WORD_BYTES = byte_set(range(48, 58), range(65, 91), range(97, 123), range(128, 256))
#: Share of a template's words that must stand in the text in their order.
LEAST_MATCH = 0.6
#: Words that may be put in or left out: one, and one more for so many words of a template.
WORDS_PER_SLIP = 5


@dataclass(frozen=True)
class Notice:
    """The words of a licence notice, and phrases that must all be in the text for it to count."""

    label: str
    words: str
    phrases: tuple[str, ...]


#: The usual short notices of common licences, in lower case and without punctuation.
NOTICES = [
    Notice("agpl", "gnu affero general public license", ("affero general public license",)),
    Notice("apache", "licensed under the apache license version 2 0", ("apache license",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
                  "the following conditions are met", ("redistribution and use", "source and binary forms")),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("gpl", "licensed under the gnu general public license version 3", ("gnu general public license",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
                  "granted", ("permission to use copy modify", "with or without fee")),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files", ("permission is hereby granted", "free of charge")),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
]


def phrase_starts(hashes: np.ndarray, rows: np.ndarray, phrase: str) -> np.ndarray:
    """Indexes of words from which on the phrase's words stand one after another in one row."""
    words = [np.uint64(word_hash(w)) for w in phrase.split()]
    found = np.flatnonzero(hashes[:len(hashes) - len(words) + 1] == words[0]) if len(hashes) >= len(words) else np.zeros(0, int)
    for i, word in enumerate(words[1:], 1):
        found = found[hashes[found + i] == word]
    return found[rows[found] == rows[found + len(words) - 1]]


def notices_of(table: DataFrame) -> list[Notice]:
    """Notices from a table with the columns ``label``, ``text`` and ``phrases`` (an array of strings, or null).

    Texts and phrases are written as people write them; case and punctuation don't matter. Rows without a label or a word
    are left out. Every task holds all notices, so the table should list licences, not files.
    """
    def plain(text: str | None) -> str:
        small = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        return " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small))

    rows = table.select("label", "text", "phrases").where("label is not null").distinct().collect()
    made = [Notice(r["label"], plain(r["text"]), tuple(filter(None, map(plain, r["phrases"] or [])))) for r in rows]
    return sorted((n for n in made if n.words), key=lambda n: (n.label, n.words, n.phrases))


def words_in_order(places: dict[int, list[int]], part: list[int]) -> int:
    """How many words of a template stand in ``part`` in the template's order. ``places`` has each word's, last one first."""
    ends: list[int] = []
    for word in part:
        for place in places.get(word, ()):
            k = bisect_left(ends, place)
            ends[k:k + 1] = [place]
    return len(ends)


class NoticeIndex:
    """Postings of every notice's rarest words."""

    def __init__(self, notices: list[Notice], frequency: dict[int, int], documents: int):
        self.notices = notices
        self.templates = [[word_hash(w) for w in n.words.split()] for n in notices]
        self.vocabulary = np.unique(np.array([w for words in self.templates for w in words], np.uint64))
        self.idf = {w: math.log((1 + documents) / (1 + frequency.get(w, 0))) for words in self.templates for w in words}
        self.postings, self.places, leads = [], [], set()
        for words in self.templates:
            rarest = sorted(range(len(words)), key=lambda place: (-self.idf[words[place]], words[place]))
            # so many words may be missing, and one more than that can't all be
            wrong = int((1 - LEAST_MATCH) * len(words))
            leads.update(words[place] for place in rarest[:wrong + 1])
            self.postings.append([(np.uint64(words[place]), place) for place in rarest[:wrong + 2]])
            places = defaultdict(list)
            for place in range(len(words) - 1, -1, -1):
                places[words[place]].append(place)
            self.places.append(dict(places))
        # a text without any of these can't hold enough of a notice
        self.leads = np.array(sorted(leads), np.uint64)

    def find(self, hashes: np.ndarray) -> dict[str, float]:
        """Labels of the notices in one text, each with the best share of its words that stand there in order."""
        known = np.flatnonzero(np.isin(hashes, self.vocabulary))
        words = hashes[known]
        found: dict[str, float] = {}
        for notice, template, postings, places in zip(self.notices, self.templates, self.postings, self.places, strict=True):
            size, slip = len(template), 1 + len(template) // WORDS_PER_SLIP
            starts = np.sort(np.concatenate([known[words == word] - place for word, place in postings]))
            votes = np.searchsorted(starts, starts + slip, "right") - np.arange(len(starts))
            starts = np.unique(starts[votes >= min(2, size)])
            # the part of the text that a notice with such a start lies in, as a range of its known words
            first, last = np.searchsorted(known, starts - slip), np.searchsorted(known, starts + size + slip)
            own = np.concatenate([[0], np.cumsum(np.isin(words, np.array(template, np.uint64)))])
            enough = own[last] - own[first] >= LEAST_MATCH * size
            for a, b in sorted(set(zip(first[enough].tolist(), last[enough].tolist(), strict=True))):
                match = words_in_order(places, words[a:b].tolist()) / size
                if match >= LEAST_MATCH and match > found.get(notice.label, 0):
                    part = words[a:b]
                    if all(phrase_starts(part, np.zeros(len(part), int), p).size for p in notice.phrases):
                        found[notice.label] = match
        return found


def _words(texts: Texts) -> tuple[Words, np.ndarray]:
    data = lower_ascii(texts.data)
    words = split_words(Texts(data, texts.offsets), WORD_BYTES)
    return words, span_hashes(data, words.start, words.end)


def word_frequencies(docs: DataFrame, notices: list[Notice]) -> dict[int, int]:
    """In how many texts of the corpus each word of the notices stands."""
    wanted = np.array(sorted({word_hash(w) for n in notices for w in n.words.split()}), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                words, hashes = _words(texts)
                at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
                hit = wanted[at] == hashes
                total += np.bincount(np.unique(words.row[hit] * len(wanted) + at[hit]) % len(wanted), minlength=len(wanted))
        yield pa.record_batch([pa.array(wanted.view(np.int64)), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {r["word"] % (1 << 64): r["n"] for r in rows}


def scan(docs: DataFrame, phrases: dict[str, str], notices: list[Notice] | None = None) -> DataFrame:
    """Licence labels of every row.

    ``phrases`` maps phrases to labels; each place where a phrase's words stand together counts. Notices (default
    ``NOTICES``; ``notices_of`` reads others from a table) add labels.
    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (their smallest and largest first word,
    else null), base_labels, labels (both distinct, sorted and comma-joined) and score: 1 with a phrase, else the best
    notice's share of words in order. Null and empty texts have no words and no labels.
    """
    notices = notices or NOTICES
    index = NoticeIndex(notices, word_frequencies(docs, notices), docs.count())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_chunks(batch.column("text")):
                words, hashes = _words(texts)
                borders = np.searchsorted(words.row, np.arange(texts.rows + 1))
                base = defaultdict(list)
                for phrase, name in phrases.items():
                    for at in phrase_starts(hashes, words.row, phrase).tolist():
                        base[int(words.row[at])].append((at - int(borders[words.row[at]]), name))
                more = {row: index.find(hashes[borders[row]:borders[row + 1]])
                        for row in np.unique(words.row[np.isin(hashes, index.leads)]).tolist()}
                rows = []
                for row in range(texts.rows):
                    places, found = base.get(row, []), more.get(row, {})
                    own = {name for _, name in places}
                    rows.append((int(borders[row + 1] - borders[row]), len(places), min(places)[0] if places else None,
                                 max(places)[0] if places else None, ",".join(sorted(own)), ",".join(sorted(own | set(found))),
                                 1.0 if places else max(found.values(), default=0.0)))
                columns = zip(zip(*rows, strict=True), kinds, strict=True)
                yield pa.record_batch([batch.column("doc_id").slice(first, texts.rows), *[pa.array(c, k) for c, k in columns]], names)

    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, n_words long, n_base long, first_word long, "
                                                          "last_word long, base_labels string, labels string, score double")
