"""The language model's counts against plain Python, its gradients and norms by brute force, and its worth on held-out texts.

All texts are made up: random words, each likely to be followed by certain others.
"""

import math
import random
import re
import tracemalloc
from collections import Counter
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pytest

from eventflow.llm import likelihood
from eventflow.llm.text import text_chunks

SCHEMA = "doc_id long, text string, n long, chunk string"


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [""]


def chained(seed: int, n: int) -> str:
    rng, out = random.Random(seed), [seed % 2]
    for _ in range(n):
        out.append((out[-1] * 3 + rng.choice([1, 2, 2, 5]) * 2) % 400)
    return " ".join(f"w{x}" + ("" if x % 7 else f"x{rng.randrange(40)}") for x in out)


@pytest.fixture(scope="module")
def rows():
    texts = [None, "", " \n", "Über DIE Straße", "a", "é", "word " * 30_000] + [chained(i, 300) for i in range(300)]
    return [(i, t, 1, "x") for i, t in enumerate(texts)] + [(7, texts[7], 1, "x"), (None, texts[8], None, None)]


def test_scores(spark, rows):
    held = [(1000 + i, chained(5000 + i, 200), 1, "y") for i in range(30)] + [(2000, "unseen Words only", 1, "y")]
    model = likelihood.train(spark.createDataFrame(rows, SCHEMA).repartition(2))
    made = {(r.doc_id, r.n_tokens): r for r in likelihood.score_texts(spark.createDataFrame(rows + held, SCHEMA).repartition(3), model).collect()}
    count = Counter(t for r in rows for t in tokens(r[1]))
    for doc, text, *_ in rows + held:
        words = tokens(text)
        r = made[doc, len(words)]
        base = sum(math.log10((count[w] + 0.5) / (count.total() + 0.5 * (len(count) + 1))) for w in words)
        assert (r.n_known, r.train_tokens) == (sum(count[w] > 0 for w in words), count.total())
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and -1e9 < r.score < 0
    unseen = [made[1000 + i, 202] for i in range(30)]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 0.1 * 202 * 30  # a tenth of a digit a token


def test_empty_tables(spark, rows):
    none, some = spark.createDataFrame([], SCHEMA), spark.createDataFrame(rows[:9], SCHEMA)
    model = likelihood.train(none)
    assert likelihood.score_texts(none, model).count() == 0
    got = likelihood.score_texts(some, model).collect()
    assert len(got) == 9 and all(r.n_known == r.train_tokens == 0 and math.isfinite(r.score) for r in got)


def test_probabilities_of_all_events_sum_to_one():
    rng = np.random.default_rng(2)
    model = likelihood.LogBilinear.start(np.full(likelihood.EVENTS, 1 / likelihood.EVENTS))
    model.target += rng.normal(0, 1, model.target.shape).astype(np.float32)
    event = np.arange(likelihood.EVENTS)
    scorer = likelihood.Scorer(model)
    for last, before in ((0, 0), (3, 900), (3, 900)):
        log = scorer.log_probability(event, np.full_like(event, last), np.full_like(event, before))
        assert abs(np.exp(log).sum() - 1) < 1e-3


def test_a_step_follows_the_gradient():
    """The change of the noise-contrastive objective for a small change of each parameter, by brute force."""
    rng = np.random.default_rng(3)
    share = rng.dirichlet(np.ones(likelihood.EVENTS))
    model = likelihood.LogBilinear(*[a.astype(np.float64) for a in likelihood.LogBilinear.start(share).arrays()])
    event, last, before = rng.integers(0, 20, (3, 50))
    noise = np.random.default_rng(9).choice(likelihood.EVENTS, likelihood.NOISE, p=share)

    def objective(m: likelihood.LogBilinear) -> float:
        total = 0.0
        for e, a, b in zip(event, last, before):
            vector = m.context[a] * m.scale[0] + m.context[b] * m.scale[1]
            for x, sign in ((e, 1), *((n, -1) for n in noise)):
                score = vector @ m.target[x] + m.bias[x] - math.log(likelihood.NOISE * share[x])
                total -= math.log1p(math.exp(-sign * score))
        return total

    trainer = likelihood.Trainer(model, share, 9, rate=1e-3)
    for seen in trainer.seen:
        seen[:] = 1e12  # steps are then in proportion to the gradient
    trainer.seen = [s.astype(np.float64) for s in trainer.seen]
    trainer.step(event, last, before)
    start = objective(model)
    for which, at in ((0, (event[0], 2)), (0, (last[3], 1)), (1, (event[5], 4)), (1, (noise[0], 0)), (2, (1, 3)), (3, (event[2],))):
        moved = likelihood.LogBilinear(*[a.copy() for a in model.arrays()])
        moved.arrays()[which][at] += 1e-5
        slope = (objective(moved) - start) / 1e-5
        step = (trainer.model.arrays()[which][at] - model.arrays()[which][at]) * 1e6 / 1e-3 * math.sqrt(len(event))
        assert math.isclose(step, slope, rel_tol=2e-2, abs_tol=1e-3), (which, at)


def test_tokens_are_those_of_the_text():
    made = [t for _, texts in text_chunks(pa.array(["Ab c", None, " É\nx "])) for t in [likelihood.tokens(texts)]][0]
    assert [made.data[a:b].tobytes().decode() for a, b in zip(made.start, made.end)] == ["ab", "c", "", "", "É", "x", ""]
    assert made.row.tolist() == [0, 0, 0, 1, 2, 2, 2]


@pytest.mark.parametrize("step", ["count", "score"])
def test_memory_does_not_hold_the_tokens_of_a_whole_batch(spark, monkeypatch, step):
    docs, share = MagicMock(), np.full(likelihood.EVENTS, 1 / likelihood.EVENTS)
    if step == "count":
        likelihood.word_counts(docs)
    else:
        monkeypatch.setattr(likelihood, "TaskContext", MagicMock(get=lambda: MagicMock(partitionId=lambda: 0)))
        likelihood._score_rows(docs, likelihood.LanguageModel(
            None, np.zeros(1, np.uint64), np.zeros(1, int), np.ones(likelihood.CLASSES), 1, 1, likelihood.LogBilinear.start(share)))
    run = docs.select.return_value.mapInArrow.call_args[0][0]

    def peak(texts: int) -> int:
        batch = pa.record_batch({"doc_id": range(texts), "text": [chained(1, 10_000)] * texts})
        tracemalloc.start()
        for _ in run(iter([batch])):
            pass
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    assert peak(400) < peak(100) + 15e6
