"""Cross-tokenizer alignment against a plain version over whole texts, on made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from eventflow.llm import alignment, jobs

ODD = ["", " ", "  ", "x ", "x  ", " x", "a  b", "a\n  b", "a \n b", "a  b", "a   b\t c", "\n", "tab\there \r\n two", "it's we'll  don't",
       "<|endoftext|> <s> </s> <0x0A>", "low ▁ block", "▁", "Ünïcode ßtraße 中文字 \U0001f600 é é", "x\x00y \x1c z \x85 w", "1234567  89 ,,, ;;;",
       "end.\n\nNext  line ", "w" * 3000, "ﬁ ½ ①"]


@pytest.fixture(scope="module")
def paths():
    return jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def whole(paths):
    """The byte-level tokenizer as its file describes it."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(paths[0])
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_groups(whole, aligner: alignment.Aligner, text: str | None) -> list[tuple[list[int], list[int]]]:
    """Groups of a text that both tokenizers encode as a whole, by sets of end offsets."""
    if not text:
        return []
    a, b = whole.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    ends = []
    for ids, parts in ((a, aligner.bytes_a), (b, aligner.bytes_b)):
        if b"".join(parts[i] for i in ids) != (" " + text).encode():
            return []
        ends.append([sum(len(parts[i]) for i in ids[:k + 1]) for k in range(len(ids))])
    common = sorted({*ends[0]} & {*ends[1]})
    return [([i for i, e in zip(a, ends[0]) if low < e <= high], [i for i, e in zip(b, ends[1]) if low < e <= high])
            for low, high in zip([0, *common], common)]


def test_alignment_equals_whole_text_encoding(spark, paths, whole):
    rng = random.Random(4)
    words = "the river Stone, cloud-ing thereof Éclair naïve x1 ertion thhaerble \n\n | 中文".split(" ")
    docs = [(i, t) for i, t in enumerate(ODD)] + [(100 + i, "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", " \n "]) for _ in range(60))) for i in range(60)]
    docs += [(None, None), (5, ODD[5]), (None, docs[40][1])]
    aligner = alignment.Aligner(*paths)
    groups = [plain_groups(whole, aligner, t) for _, t in docs]
    held = Counter(p for g in groups for p in {(x, y) for a, b in g for x in a for y in b})
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    want = Counter()
    for (doc, _), g in zip(docs, groups):
        links = [(x, y) for a, b in g for x in a for y in b]
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        want[doc, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links), sum(held[p] == best[p[0]] for p in links),
             sum(held[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if g else ""] += 1
    rows = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, chunk string, part int").repartition(4)
    assert Counter(map(tuple, alignment.align_corpus(rows, *paths).collect())) == want
    assert alignment.align_corpus(rows.limit(0), *paths).count() == 0


def test_long_texts_are_cut_where_no_token_reaches_over(paths):
    """A made-up text in small parts gives the groups of the whole."""
    text = " ".join(["river's  stone\n cloud \n\n garden", "x1 ,, é "] * 50)
    parts = list(alignment.text_parts(text, 40))
    assert " ".join(parts) == text and len(parts) > 20
    whole, cut = alignment.word_units(text), [u for p in parts for u in alignment.word_units(p)]
    aligner = alignment.Aligner(*paths)
    aligner.learn(whole + cut)
    assert ";".join(aligner.groups[aligner.number[w]] for w in cut) == ";".join(aligner.groups[aligner.number[w]] for w in whole)


def test_merged_runs_count_every_pair_once_for_each_run():
    """Made-up runs, more entries than a block."""
    import numpy as np
    import zstandard

    rng, runs, total = np.random.default_rng(1), [], Counter()
    for _ in range(5):
        pairs = np.unique(rng.integers(0, 40, 300) << 32 | rng.integers(0, 30, 300))
        entries = np.stack([pairs, rng.integers(1, 9, len(pairs))], axis=1)
        total.update(dict(entries.tolist()))
        runs.append(entries)
    made = [[] for _ in runs]
    for number, _, n, top in alignment.merged_runs([zstandard.compress(r.astype("<u8").tobytes()) for r in runs]):
        made[number].append((n, top))
    best = {a: max(n for p, n in total.items() if p >> 32 == a) for a in {p >> 32 for p in total}}
    assert made == [[(total[p], total[p] == best[p >> 32]) for p, _ in r.tolist()] for r in runs]
