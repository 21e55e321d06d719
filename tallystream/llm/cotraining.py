"""A quality classifier with two views of a document that teach each other.

* The **content view** sees words and runs of symbols.  Each has the evidence against a document that
  it gave in the labelled sample: the log odds of occurring in rejected documents, less a
  margin for rare ones.  A document is judged by its strongest and its mean evidence.
* The **metadata view** sees no words: language, source, length, and how the page is laid out.

Both are fitted on the labelled sample.  In each round, either view labels the unlabelled documents
that it is sure of, for the other view to learn from.  At the end the views are calibrated on labelled
documents set aside, and one combined score is computed for every document.

Samples are bounded by parameters, and one task learns from them; only the finished model passes
through the driver.  Scoring reads every whole text.
"""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.session import ship_package

SAMPLE = 10_000  # labelled documents, and as many unlabelled ones
ROUNDS = 3
SURE = 0.98
TOKEN_BITS = 20
MARGIN = 1.5  # standard errors taken off a token's evidence
GROUPS = 32  # hash groups for languages and sources

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
LINES = np.ones(256, dtype=bool)
LINES[0x0A] = False
CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[0x41:0x5B] = True
LAYOUT = ["log_bytes", "word_length", "line_words", "symbols", "capitals", "repeated_words", "repeated_lines"]


def _distinct(w: wb.Words) -> np.ndarray:
    """Distinct words of each text."""
    text = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
    order = np.lexsort((w.hashes, text))
    h, t = w.hashes[order], text[order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.bincount(t[new], minlength=len(w.bounds) - 1)


def read_chunk(chunk: wb.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers of a chunk, the text each belongs to, and the layout measurements of each text."""
    words, signs = wb.words(chunk, wb.LETTERS_AND_DIGITS, lower=True), wb.words(chunk, SYMBOLS)
    lines = wb.words(chunk, LINES)
    n, n_lines = np.diff(words.bounds), np.diff(lines.bounds)
    tokens = np.concatenate([words.hashes, signs.hashes]) >> np.uint64(64 - TOKEN_BITS)
    texts = np.concatenate([np.repeat(np.arange(len(n)), n), np.repeat(np.arange(len(n)), np.diff(signs.bounds))])
    size = np.diff(chunk.offsets)
    share = lambda kind: np.diff(np.concatenate([[0], np.cumsum(kind[chunk.data])])[chunk.offsets]) / np.maximum(size, 1)
    layout = np.stack([np.log1p(size), size / (n + 1), n / (n_lines + 1), share(SYMBOLS), share(CAPITALS),
                       1 - _distinct(words) / np.maximum(n, 1), 1 - _distinct(lines) / np.maximum(n_lines, 1)], axis=1)
    return tokens.astype(np.int64), texts, layout


def _groups(batch: pa.RecordBatch) -> np.ndarray:
    """One column for each hash group of languages and sources."""
    table = np.zeros((batch.num_rows, 2 * GROUPS))
    for i, name in enumerate(("lang_group", "source_group")):
        table[np.arange(batch.num_rows), i * GROUPS + batch.column(name).to_numpy()] = 1
    return table


def _features(batches):
    """Tokens and metadata of sampled documents."""
    for batch in batches:
        groups = _groups(batch)
        for chunk in wb.chunks(batch.column("text")):
            tokens, texts, layout = read_chunk(chunk)
            order, ends = np.argsort(texts, kind="stable"), np.cumsum(np.bincount(texts, minlength=len(layout)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(chunk.first, len(layout)), batch.column("label").slice(chunk.first, len(layout)),
                 pa.array(np.split(tokens[order].astype(np.int32), ends[:-1]), pa.list_(pa.int32())),
                 pa.array(list(np.hstack([layout, groups[chunk.first:chunk.last]])), pa.list_(pa.float64()))], ["doc_id", "label", "tokens", "metadata"])


class Logistic:
    """Logistic regression on standardised columns, fitted by Newton steps with a ridge penalty."""

    def __init__(self, x: np.ndarray, y: np.ndarray, penalty: float = 1.0):
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        z = self._columns(x)
        self.weights = np.zeros(z.shape[1])
        ridge = np.full(z.shape[1], penalty)
        ridge[0] = 1e-3
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ self.weights, -30, 30)))
            hessian = (z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge)
            step = np.linalg.solve(hessian, z.T @ (y - p) - ridge * self.weights)
            self.weights += np.clip(step, -5, 5)

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.hstack([np.ones((len(x), 1)), np.clip((x - self.mean) / self.scale, -10, 10)])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._columns(x) @ self.weights, -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logit(x)))


def _evidence(tokens: list[np.ndarray], y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token the number of good and of rejected documents that hold it."""
    counts = np.zeros((2, 1 << TOKEN_BITS), dtype=np.int32)
    for t, good in zip(tokens, y):
        counts[int(good)][np.unique(t)] += 1
    return counts[1], counts[0]


def _weights(good: np.ndarray, bad: np.ndarray, n_good: int, n_bad: int) -> np.ndarray:
    """Evidence against a document for each token: log odds less a margin, never negative."""
    odds = np.log((bad + 0.5) / (n_bad + 1)) - np.log((good + 0.5) / (n_good + 1))
    return np.maximum(odds - MARGIN * np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5)), 0).astype(np.float32)


def _summary(weights: np.ndarray, tokens: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """Strongest and mean evidence in each text."""
    own, strongest = weights[tokens], np.zeros(n)
    np.maximum.at(strongest, texts, own)
    return np.stack([strongest, np.bincount(texts, own, n) / np.maximum(np.bincount(texts, minlength=n), 1)], axis=1)


class ContentView:
    """Token evidence and the regression on it."""

    def __init__(self, tokens: list[np.ndarray], y: np.ndarray, folds: int = 4):
        good, bad = _evidence(tokens, y)
        self.weights = _weights(good, bad, int(y.sum()), int((1 - y).sum()))
        # Each fold is summarised with the evidence of the others, as a new document would be.
        x = np.zeros((len(y), 2))
        for fold in range(folds):
            own = np.arange(len(y)) % folds == fold
            g, b = _evidence([t for t, i in zip(tokens, own) if i], y[own])
            x[own] = self.summary([t for t, i in zip(tokens, own) if i], _weights(good - g, bad - b, int(y[~own].sum()), int((1 - y[~own]).sum())))
        self.model = Logistic(x, y)

    def summary(self, tokens: list[np.ndarray], weights: np.ndarray | None = None) -> np.ndarray:
        weights = self.weights if weights is None else weights
        own = (weights[t] for t in tokens)  # one document at a time, to hold no second copy of the sample
        return np.array([(w.max(), w.mean(dtype=np.float64)) if len(w) else (0, 0) for w in own], dtype=np.float64).reshape(-1, 2)

    def logit(self, tokens: list[np.ndarray]) -> np.ndarray:
        return self.model.logit(self.summary(tokens))


class Views:
    """Both views, trained together, and their calibrated combination."""

    def __init__(self, tokens: list[np.ndarray], metadata: np.ndarray, labels: np.ndarray):
        """``labels``: 1 good, 0 rejected, -1 unlabelled."""
        known, pool = np.flatnonzero(labels >= 0), np.flatnonzero(labels < 0)
        aside, base = known[::5], np.delete(known, np.s_[::5])
        pick = lambda rows: [tokens[i] for i in rows]
        taught = [np.zeros(0, np.int64), np.zeros(0, np.int64)]  # pseudo-labelled rows that each view learns from
        guesses = [np.zeros(0), np.zeros(0)]
        for round_ in range(ROUNDS + 1):
            rows = [np.concatenate([base, t]) for t in taught]
            y = [np.concatenate([labels[base], g]) for g in guesses]
            self.content, self.layout = ContentView(pick(rows[0]), y[0]), Logistic(metadata[rows[1]], y[1])
            if round_ == ROUNDS or not len(pool) or not len(aside):
                break
            for teacher, logit in ((0, self.content.logit(pick(pool))), (1, self.layout.logit(metadata[pool]))):
                own = self.content.logit(pick(aside)) if teacher == 0 else self.layout.logit(metadata[aside])
                p = Logistic(own[:, None], labels[aside]).probability(logit[:, None])
                sure = (p > SURE) | (p < 1 - SURE)
                taught[1 - teacher], guesses[1 - teacher] = pool[sure], (p[sure] > 0.5).astype(float)
        self.combined = Logistic(self._logits(pick(aside), metadata[aside]), labels[aside]) if len(aside) else None

    def _logits(self, tokens, metadata) -> np.ndarray:
        return np.stack([self.content.logit(tokens), self.layout.logit(metadata)], axis=1)

    def score(self, chunk: wb.Chunk, groups: np.ndarray) -> np.ndarray:
        """Probability that each text of a chunk is good."""
        tokens, texts, layout = read_chunk(chunk)
        content = self.content.model.logit(_summary(self.content.weights, tokens, texts, len(layout)))
        return self.combined.probability(np.stack([content, self.layout.logit(np.hstack([layout, groups]))], axis=1))


def _learn(batches):
    """The trained views as one row, or none if the labelled sample is all of one kind."""
    parts = [b for b in batches if b.num_rows]
    known = np.concatenate([np.zeros(0, np.int64), *(b.column("label").to_numpy() for b in parts)])
    if len(np.unique(known[known >= 0])) == 2:
        tokens = [t.values.to_numpy() for b in parts for t in b.column("tokens")]  # views, not copies
        metadata = np.concatenate([b.column("metadata").flatten().to_numpy().reshape(b.num_rows, -1) for b in parts])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(Views(tokens, metadata, known))])], ["model"])


def classify(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, score, kept)`` for every row of ``documents(doc_id, text, lang, source)``.

    A document of ``labels(doc_id, quality, toxic)`` is good if its quality is 1 and it
    is not toxic; labels with nulls are left out.  ``score`` is the probability of being good and
    ``kept`` tells whether it is at least one half.  Texts, languages and sources may be null
    or empty.  Without labels of both kinds nothing can be learnt: every score is 1.
    """
    spark = documents.sparkSession
    ship_package(spark)
    group = lambda name: F.pmod(F.xxhash64(F.col(name).cast("string")), F.lit(GROUPS)).cast("int").alias(f"{name}_group")
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), group("lang"), group("source"))
    named = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy(F.col("doc_id").cast("long")).agg(
        F.min(F.expr("int(quality = 1 and toxic = 0)")).alias("label"))
    ids = documents.select(F.col("doc_id").cast("long")).where("doc_id is not null").distinct().join(named, "doc_id", "left")
    order = F.xxhash64("doc_id")
    chosen = ids.where("label is not null").orderBy(order).limit(sample).union(
        ids.where("label is null").orderBy(order).limit(sample).select("doc_id", F.lit(-1)))
    # The sample is bounded by its parameter, so it can be sent to every task.
    features = docs.join(F.broadcast(chosen), "doc_id").mapInArrow(_features, "doc_id long, label int, tokens array<int>, metadata array<double>")
    model = (features.repartition(1).sortWithinPartitions(order, "tokens").select("label", "tokens", "metadata")
             .mapInArrow(_learn, "model binary").first())
    if model is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"), F.lit(True).alias("kept"))
    shared = spark.sparkContext.broadcast(pickle.loads(model.model))

    def run(batches):
        for batch in batches:
            groups = _groups(batch)
            scores = [shared.value.score(chunk, groups[chunk.first:chunk.last]) for chunk in wb.chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate([np.zeros(0), *scores]))], ["doc_id", "score"])
    return docs.mapInArrow(run, "doc_id long, score double").withColumn("kept", F.col("score") >= 0.5)
