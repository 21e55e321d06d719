"""The byte model against a plain recursive version, and what it must tell apart."""

import collections
import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tallystream.llm import context_tree

DEPTH = context_tree.DEPTH
COLUMNS = "doc_id long, text string, held_out boolean"


def byte_sequence(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(b"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return b"\n" * DEPTH + b" ".join(words) + b"\n"


def decisions(data, at):
    """``(bits before, bit)`` for the eight decisions of a byte."""
    bits = f"{data[at]:08b}"
    return [(bits[:i], int(bits[i])) for i in range(8)]


class PlainTree:
    def __init__(self, texts):
        self.counts, self.longer = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)
        self.weights = {}
        for data in map(byte_sequence, texts):
            for at in range(DEPTH, len(data)):
                for before, bit in decisions(data, at):
                    for depth in range(DEPTH + 1):
                        self.counts[data[at - depth:at], before][bit] += 1
                        if depth:
                            self.longer[data[at - depth + 1:at], before].add(data[at - depth:at])

    def own(self, node):
        a, b = self.counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weight(self, node):
        if node not in self.weights:
            context, before = node
            result = self.own(node)
            if len(context) < DEPTH:
                below = sum(self.weight((c, before)) for c in self.longer[node])
                high = max(result, below)
                result = high + math.log(math.exp(result - high) / 2 + math.exp(below - high) / 2)
            self.weights[node] = result
        return self.weights[node]

    def one(self, data, at, before, depth=0):
        """Probability of a one from the contexts of ``depth`` and more bytes; None if never seen."""
        node = data[at - depth:at], before
        zeros, ones = self.counts.get(node, (0, 0))
        if not zeros + ones:
            return None
        estimate = (ones + 0.5) / (zeros + ones + 1)
        longer = self.one(data, at, before, depth + 1) if depth < DEPTH else None
        if longer is None:
            return estimate
        share = math.exp(self.own(node) - math.log(2) - self.weight(node))
        return share * estimate + (1 - share) * longer

    def score(self, text):
        data, result = byte_sequence(text), 0.0
        for at in range(DEPTH, len(data)):
            for before, bit in decisions(data, at):
                one = self.one(data, at, before)
                one = 0.5 if one is None else one
                result += math.log10(one if bit else 1 - one)
        return result


@pytest.mark.parametrize("held", [2, None])
def test_scores_equal_a_plain_tree(documents, texts, monkeypatch, held):
    monkeypatch.setattr(context_tree, "HELD_RUNS", 500)  # many parts
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 9000)
    rows = documents if held else documents.drop("held_out").selectExpr("*", "true as held_out")
    tree = PlainTree([t for i, t in texts if held and i % 7 != held])
    got = {r.doc_id: r for r in context_tree.score_texts(rows).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        expected = tree.score(t)
        assert got[i].score == pytest.approx(expected, rel=1e-6)
        assert got[i].bits_per_byte == pytest.approx(-expected * math.log2(10) / (len(byte_sequence(t)) - DEPTH), rel=1e-6)


def test_order_of_words_counts(spark, texts):
    learnt = [(i, "the cat sat on the mat and the dog lay by the door", False) for i in range(30)]
    asked = [(100, "the dog lay by the door", True), (101, "door the by lay dog the", True)]
    got = {r.doc_id: r for r in context_tree.score_texts(spark.createDataFrame(learnt + asked, COLUMNS)).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 3


def test_more_texts_give_more_contexts(spark, texts):
    sizes = [context_tree.count_keys(spark.createDataFrame([(i, t, False) for i, t in texts[:n]], COLUMNS)).where("is_run").count()
             for n in (5, 20, 40)]
    assert sizes[0] < sizes[1] < sizes[2]


def peak_bytes(work):
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tasks_hold_a_bounded_part_of_the_runs():
    runs = np.unique(np.random.default_rng(5).integers(0, 1 << 48, 800_000))  # made up for the test
    batches = lambda: (pa.RecordBatch.from_arrays([pa.array(x), pa.array(np.ones(len(x), dtype=np.int64))], ["run", "count"])
                       for x in np.array_split(runs, 80))
    top = (np.full(1 << 16, 0.5),) * 3
    assert peak_bytes(lambda: [None for _ in context_tree._weigh(batches())]) < 200 << 20
    assert peak_bytes(lambda: [None for _ in context_tree._score_runs(top)(batches())]) < 200 << 20


def test_lookup_is_small_and_finds_every_key():
    keys = np.unique(np.random.default_rng(6).integers(-1 << 62, 1 << 62, 300_000))  # made up for the test
    values = np.arange(len(keys), dtype=float)
    assert peak_bytes(lambda: context_tree.Lookup(keys, values)) < 100 * len(keys)
    assert (context_tree.Lookup(keys, values)[keys[::-1]] == values[::-1]).all()
