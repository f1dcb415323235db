"""How likely texts are under a log-bilinear language model of the corpus.

A token is a frequent word, the end of a text, or a rare word. Rare words share classes by their last two bytes, so the model
predicts one of about a thousand events: the predicted vector is the sum of the last two events' vectors, each scaled by its
position, and an event's score is that vector times its own plus a bias. A rare word's probability is its class's times its
share of the class.

Training tells real next events from noise (noise-contrastive estimation), so no step normalises. Every task trains on its
texts from the same start, and the models are averaged by tokens. Scoring normalises exactly: matrix products give the scores
of all events in each distinct context.

Word counts cover the whole training corpus. Their table is joined, as a table, with the distinct words of each chunk of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from eventflow.llm.storage import saved
from eventflow.llm.text import Texts, lower_ascii, span_hashes, split_words, text_chunks

#: Events for frequent words (the end of a text is the first), and classes of rare words.
FREQUENT, CLASSES = 768, 256
EVENTS = FREQUENT + CLASSES
FACTORS = 16
#: Tokens in a training step, and noise events drawn for it.
STEP, NOISE = 2048, 64
#: Contexts normalised at a time.
CONTEXTS = 1024
_END = np.uint64(0)


@dataclass(frozen=True)
class Tokens:
    """All tokens of some texts in order, each text closed by an end token: hash, byte span, ending class and text."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    ending: np.ndarray
    row: np.ndarray
    data: np.ndarray


def tokens(texts: Texts) -> Tokens:
    data, words = lower_ascii(texts.data), split_words(texts)
    ending = (data[words.end - 1].astype(int) * 31 + np.where(words.end - words.start > 1, data[words.end - 2], 0)) % CLASSES
    close = np.cumsum(words.per_row(texts.rows))
    small = np.int32 if len(data) < 1 << 31 else np.int64
    made = [np.insert(x, close, e) for x, e in ((span_hashes(data, words.start, words.end), _END), *[
        (x.astype(small), e) for x, e in ((words.start, 0), (words.end, 0), (ending, 0), (words.row, np.arange(texts.rows)))])]
    return Tokens(*made, data)


def _hash(word: bytes) -> np.uint64:
    return span_hashes(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))[0]


@dataclass(frozen=True)
class DistinctWords:
    """Distinct tokens: sorted hashes, counts, ending classes, and the words (binary; the end is an empty word)."""

    hash: np.ndarray
    n: np.ndarray
    ending: np.ndarray
    word: pa.Array

    @staticmethod
    def of(made: Tokens) -> DistinctWords:
        hashes, first, n = np.unique(made.hash, return_index=True, return_counts=True)
        words = [made.data[a:b].tobytes() for a, b in zip(made.start[first], made.end[first], strict=True)]
        return DistinctWords(hashes, n, made.ending[first], pa.array(words, pa.binary()))

    @staticmethod
    def merged(parts: Iterable[DistinctWords]) -> DistinctWords:
        parts = list(parts)
        hashes, first, which = np.unique(np.concatenate([p.hash for p in parts]), return_index=True, return_inverse=True)
        return DistinctWords(hashes, np.bincount(which, np.concatenate([p.n for p in parts])).astype(np.int64),
                             np.concatenate([p.ending for p in parts])[first], pa.concat_arrays([p.word for p in parts]).take(pa.array(first)))


def word_counts(docs: DataFrame) -> DataFrame:
    """Every token of the corpus: word (binary, empty for the end of a text), ending and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = DistinctWords.merged(DistinctWords.of(tokens(texts)) for _, texts in text_chunks(batch.column("text")))
                yield pa.record_batch([found.word, pa.array(found.ending.astype(np.int32)), pa.array(found.n)], ["word", "ending", "n"])

    return docs.select("text").mapInArrow(count, "word binary, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass
class LogBilinear:
    """Event vectors as context and as target, the scale of both context positions, and biases."""

    context: np.ndarray
    target: np.ndarray
    scale: np.ndarray
    bias: np.ndarray

    @staticmethod
    def start(share: np.ndarray, seed: int = 5) -> LogBilinear:
        """Small random vectors; the biases are the events' own log shares."""
        random = np.random.default_rng(seed)
        small = random.normal(0, 0.1, (2, EVENTS, FACTORS)).astype(np.float32)
        return LogBilinear(small[0], small[1], np.ones((2, FACTORS), np.float32), np.log(share).astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.target, self.scale, self.bias]

    def predicted(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        return self.context[last] * self.scale[0] + self.context[before] * self.scale[1]

    def norms(self, contexts: np.ndarray) -> np.ndarray:
        """Logarithm of the sum of all events' exponentiated scores in each context (last event * EVENTS + the one before)."""
        vector, norm = self.predicted(*np.divmod(contexts, EVENTS)), np.empty(len(contexts), np.float32)
        for at in range(0, len(contexts), CONTEXTS):
            scores = vector[at:at + CONTEXTS] @ self.target.T + self.bias
            most = scores.max(1, keepdims=True)
            scores -= most
            norm[at:at + CONTEXTS] = np.log(np.exp(scores, out=scores).sum(1)) + most[:, 0]
        return norm


class Scorer:
    """Normalised log probabilities; each context is normalised once."""

    def __init__(self, model: LogBilinear):
        self.model, self.norm = model, np.full(EVENTS * EVENTS, np.nan, np.float32)

    def log_probability(self, event: np.ndarray, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        context = last * EVENTS + before
        new = np.unique(context[np.isnan(self.norm[context])])
        self.norm[new] = self.model.norms(new)
        score = np.einsum("ij,ij->i", self.model.predicted(last, before), self.model.target[event])
        return score + self.model.bias[event] - self.norm[context]


def _added(index: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the value rows by event."""
    order = np.argsort(index.astype(np.uint16), kind="stable")
    keys, first = np.unique(index[order], return_index=True)
    total = np.zeros((EVENTS, values.shape[1]), np.float32)
    total[keys] = np.add.reduceat(values[order], first, axis=0)
    return total


class Trainer:
    """Noise-contrastive steps with rates that shrink by the gradients seen."""

    def __init__(self, model: LogBilinear, share: np.ndarray, seed: int, rate: float = 0.1):
        self.model = LogBilinear(*[a.copy() for a in model.arrays()])
        self.share, self.rate, self.random = share, rate, np.random.default_rng(seed)
        self.log_noise = np.log(NOISE * share).astype(np.float32)
        self.seen = [np.full(a.shape, 1e-2, np.float32) for a in model.arrays()]

    def step(self, event: np.ndarray, last: np.ndarray, before: np.ndarray) -> None:
        m, noise = self.model, self.random.choice(EVENTS, NOISE, p=self.share)
        vector = m.predicted(last, before)
        real = np.einsum("ij,ij->i", vector, m.target[event]) + m.bias[event] - self.log_noise[event]
        false = vector @ m.target[noise].T + (m.bias - self.log_noise)[noise]
        up = 1 / (1 + np.exp(np.clip(real, -30, 30)))  # pull towards what came
        down = 1 / (1 + np.exp(-np.clip(false, -30, 30)))  # push from the noise
        pull = up[:, None] * m.target[event] - down @ m.target[noise]
        target = _added(event, up[:, None] * vector)
        np.subtract.at(target, noise, down.T @ vector)
        bias = np.bincount(event, up, EVENTS) - np.bincount(noise, down.sum(0), EVENTS)
        context = _added(last, pull * m.scale[0]) + _added(before, pull * m.scale[1])
        scale = np.stack([(pull * m.context[last]).sum(0), (pull * m.context[before]).sum(0)])
        for value, seen, gradient in zip(m.arrays(), self.seen, (context, target, scale, bias), strict=True):
            gradient = (gradient / np.sqrt(len(event))).astype(np.float32)
            seen += gradient ** 2
            value += self.rate * gradient / np.sqrt(seen)


@dataclass
class LanguageModel:
    """``counts`` is the table of all training tokens; ``words`` are the sorted hashes of frequent ones and ``events`` their
    events; ``mass`` is the smoothed count of each class of rare words; ``total`` and ``distinct`` count training tokens."""

    counts: DataFrame
    words: np.ndarray
    events: np.ndarray
    mass: np.ndarray
    total: int
    distinct: int
    network: LogBilinear

    def sequence(self, made: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every token's event, the one before it, and the one before that; an end stands before a text's first token."""
        at = np.minimum(np.searchsorted(self.words, made.hash), len(self.words) - 1)
        event = np.where(self.words[at] == made.hash, self.events[at], FREQUENT + made.ending).astype(np.int64)
        last, before = np.concatenate([[0], event[:-1]]), np.concatenate([[0, 0], event[:-2]])[:len(event)]
        before[np.flatnonzero(last == 0)] = 0
        return event, last, before


def _averaged(models: DataFrame) -> tuple[float, np.ndarray]:
    """Token count and weighted sum of all models; tasks add them up until few are left for the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = 0.0, None
        for batch in batches:
            for w, v in zip(batch.column("weight").to_pylist(), batch.column("sum").to_pylist(), strict=True):
                weight, total = weight + w, np.frombuffer(v) + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch([pa.array([weight]), pa.array([total.tobytes()], pa.binary())], ["weight", "sum"])

    left = models.count()
    while left > 32:
        left = -(-left // 32)
        models = models.repartition(left).mapInArrow(add, models.schema)
    rows = models.toArrow()
    return sum(rows["weight"].to_pylist()), sum((np.frombuffer(v) for v in rows["sum"].to_pylist()), np.zeros(0) if not rows.num_rows else 0)


def train(docs: DataFrame) -> LanguageModel:
    """Count all tokens of ``docs`` (column text) and fit the network on them, in one pass over the texts each.

    Null texts count as empty: an end token. Without texts every event is equally likely.
    """
    counts = saved(word_counts(docs), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    most = counts.where(F.length("word") > 0).orderBy(F.desc("n"), "word").limit(FREQUENT - 1).toArrow()
    hashes = np.array([_END, *map(_hash, most["word"].to_pylist())])
    order = np.argsort(hashes)
    frequent = most.select(["word"]).append_column("frequent", pa.array([True] * most.num_rows, pa.bool_()))
    rare = counts.where(F.length("word") > 0).join(F.broadcast(docs.sparkSession.createDataFrame(frequent)), "word", "left_anti").groupBy(
        "ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    share, mass = np.ones(EVENTS), np.full(CLASSES, 0.5)
    share[0] += counts.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    share[1:1 + most.num_rows] += most["n"].to_numpy()
    ending, n = rare["ending"].to_numpy(), rare["n"].to_numpy()
    share[FREQUENT + ending] += n
    mass[ending] += n + 0.5 * rare["words"].to_numpy()
    share /= share.sum()
    start = LanguageModel(None, hashes[order], order, mass, total, distinct, LogBilinear.start(share))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        trainer, weight = Trainer(start.network, share, part), 0
        for batch in batches:
            for _, texts in text_chunks(batch.column("text")):
                sequence = start.sequence(tokens(texts))
                mixed = trainer.random.permutation(len(sequence[0]))
                weight += len(mixed)
                for at in range(0, len(mixed), STEP):
                    trainer.step(*[s[mixed[at:at + STEP]] for s in sequence])
        if weight:
            made = np.concatenate([a.ravel() for a in trainer.model.arrays()]).astype(float) * weight
            yield pa.record_batch([pa.array([float(weight)]), pa.array([made.tobytes()], pa.binary())], ["weight", "sum"])

    weight, made = _averaged(saved(docs.select("text").mapInArrow(fit, "weight double, sum binary"), "networks"))
    network = start.network
    if weight:
        shapes = [a.shape for a in network.arrays()]
        parts = np.split(made / weight, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        network = LogBilinear(*[p.reshape(s).astype(np.float32) for p, s in zip(parts, shapes, strict=True)])
    return LanguageModel(counts, start.words, start.events, mass, total, distinct, network)


def _row_scores(made: Tokens, rows: int, hashes: np.ndarray, model: LanguageModel, scorer: Scorer) -> tuple[np.ndarray, ...]:
    """Of each text: tokens and log10 probability; then where its distinct tokens begin (one entry more than texts), their
    places among ``hashes``, and how often each occurs."""
    log = np.bincount(made.row, scorer.log_probability(*model.sequence(made)), rows) / np.log(10)
    held, times = np.unique(made.row.astype(np.int64) * len(hashes) + np.searchsorted(hashes, made.hash), return_counts=True)
    row, held = np.divmod(held, len(hashes))
    return np.bincount(made.row, minlength=rows), log, np.searchsorted(row, np.arange(rows + 1)), held.astype("<u4"), times.astype("<u4")


def _score_rows(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Documents with the network's part of their score and the places of their tokens among their chunk's words, and the words."""
    names = ["doc_id", "chunk", "n_tokens", "network", "places", "times", "place", "word", "event"]
    kept = LanguageModel(None, *[getattr(model, f) for f in ("words", "events", "mass", "total", "distinct", "network")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, scorer = TaskContext.get().partitionId() << 32, Scorer(kept.network)
        for batch in batches:
            if not batch.num_rows:
                continue
            scored, parts = [], []  # of each run of texts only these are kept, not its tokens
            for first, texts in text_chunks(batch.column("text")):
                made = tokens(texts)
                parts.append(DistinctWords.of(made))
                scored.append((first, *_row_scores(made, texts.rows, parts[-1].hash, kept, scorer)))
                del made
            found = DistinctWords.merged(parts)
            for (first, n_tokens, log, border, held, times), part in zip(scored, parts, strict=True):
                rows, held = len(n_tokens), np.searchsorted(found.hash, part.hash).astype("<u4")[held]
                cut = list(zip(border[:-1], border[1:], strict=True))
                yield pa.record_batch([
                    batch.column("doc_id").slice(first, rows), pa.array([chunk] * rows, pa.int64()), pa.array(n_tokens), pa.array(log),
                    *[pa.array([x[a:b].tobytes() for a, b in cut], pa.binary()) for x in (held, times)],
                    pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary()), pa.nulls(rows, pa.int32())], names)
            at = np.minimum(np.searchsorted(kept.words, found.hash), len(kept.words) - 1)
            event, n = np.where(kept.words[at] == found.hash, kept.events[at], FREQUENT + found.ending), len(found.hash)
            yield pa.record_batch([
                pa.nulls(n, batch.schema.field("doc_id").type), pa.array([chunk] * n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.float64()),
                *[pa.nulls(n, pa.binary())] * 2, pa.array(np.arange(n, dtype=np.int32)), found.word, pa.array(event.astype(np.int32))], names)
            chunk += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, (
        f"doc_id {kind}, chunk long, n_tokens long, network double, places binary, times binary, place int, word binary, event int"))


def _finish(docs: pa.Table, words: pa.Table) -> pa.Table:
    order = np.argsort(words["place"].to_numpy())
    n, within = words["n"].to_numpy()[order], words["within"].to_numpy()[order]
    base, known, inside = np.log10(n + 0.5), (n > 0).astype(np.int64), []
    made: list[tuple[int, float]] = []
    for places, times in zip(docs["places"].to_pylist(), docs["times"].to_pylist(), strict=True):
        at, times = np.frombuffer(places, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
        made.append((int(known[at] @ times), float(base[at] @ times)))
        inside.append(float(within[at] @ times))
    out = docs.select(["doc_id", "n_tokens"])
    for name, values in (("n_known", pa.array([m[0] for m in made], pa.int64())), ("log_counts", pa.array([m[1] for m in made], pa.float64())),
                         ("score", pa.array(docs["network"].to_numpy() + np.array(inside)))):
        out = out.append_column(name, values)
    return out


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every text: doc_id, n_tokens (words and the end), n_known (tokens seen in training), train_tokens, base_score and
    score.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of independent tokens by smoothed counts. A
    null text counts as empty: its end alone. Repeated rows are scored each, an empty table gives an empty result, and other
    columns are not read. Very long texts are tokenised whole, in memory that grows with them.
    """
    rows = saved(_score_rows(docs, model), "token-places")
    mass = F.get(F.lit(model.mass.tolist()), F.col("event") - FREQUENT)
    n = F.coalesce("n", F.lit(0))
    words = rows.where("word is not null").select("chunk", "place", "word", "event").join(model.counts.select("word", "n"), "word", "left").select(
        F.col("chunk").alias("words_of"), "place", n.alias("n"), F.when(F.col("event") < FREQUENT, 0.0).otherwise(F.log10((n + 0.5) / mass)).alias("within"))
    documents = rows.where("word is null").select("doc_id", "chunk", "n_tokens", "network", "places", "times")
    kind = docs.schema["doc_id"].dataType.simpleString()
    made = documents.groupBy("chunk").cogroup(words.groupBy("words_of")).applyInArrow(
        _finish, f"doc_id {kind}, n_tokens long, n_known long, log_counts double, score double")
    size = float(np.log10(model.total + 0.5 * (model.distinct + 1)))
    return made.select("doc_id", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                       (F.col("log_counts") - F.col("n_tokens") * size).alias("base_score"), "score")
