"""Scoring of texts with a context-tree weighted byte model, beside a word-frequency baseline.

A text is read as one running sequence of bytes: its words with a space between them, and an end mark.
Every byte is eight binary decisions.  For each decision and each context of up to ``DEPTH`` bytes before
it, across words, the training texts give two counts and their Krichevsky-Trofimov estimate.
Context-tree weighting mixes the estimates of all depths: a context counts by how well it explained the
training bytes compared with its longer contexts.  Where a longer context was never seen for a decision,
the longest one that was takes its share.

The tree is a table and never in one place.  Its leaves are the distinct runs of ``DEPTH + 1`` bytes in all texts, with
their number in training texts, and they grow with the corpus.  They are dealt out by the two bytes just before
the decision, so that each task holds whole subtrees.  One pass over them weighs the subtrees, another
passes the mixture down to the leaves.  Only the top, at most 256 contexts of one byte, goes through Spark's driver.

Scores are joined to documents in blocks: each distinct run and word of a block of documents is looked
up once, not once for each document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.llm.graph import saved
from tallystream.session import ship_package

DEPTH = 5  # bytes of the longest context; at most 6, so that a run fits in a signed 64-bit number
BLOCK_BYTES = 24 << 20
HELD_RUNS = 1 << 18  # keys or runs that a task gathers before it counts or weighs them; it keeps four times as many counted keys
LOOKUP_BYTES = 1 << 18  # text whose words and runs are looked up at once
SPACE, END = 0x20, 0x0A
LOG2 = math.log(2)


def byte_runs(chunk: wb.Chunk, w: wb.Words) -> tuple[np.ndarray, np.ndarray]:
    """The run that ends at each byte of the texts of a chunk, and where each text's runs begin.

    The last byte of a run is the lowest of its number; the ``DEPTH`` bytes before it
    follow from the highest down, the nearest first.  End marks stand before a text.
    """
    data = chunk.data.copy()
    data[(data >= 0x41) & (data <= 0x5A)] += 0x20
    keep = wb.NOT_SPACE[data]
    follows = np.ones(len(w.starts), dtype=bool)
    follows[w.bounds[:-1][np.diff(w.bounds) > 0]] = False
    spaces = w.starts[follows] - 1
    keep[spaces], data[spaces] = True, SPACE
    ends = np.concatenate([[0], np.cumsum(keep)])[chunk.offsets]
    # After each text its end mark, repeated to be the context of the next one.
    line = np.insert(data[keep], np.repeat(ends, DEPTH), END)
    n = len(line) - DEPTH
    runs = np.zeros(n, dtype=np.int64)
    for place in [*range(DEPTH - 1, -1, -1), DEPTH]:
        runs <<= 8
        runs |= line[place:place + n]
    own = np.ones(n, dtype=bool)
    texts = np.arange(1, len(ends))
    for repeat in range(1, DEPTH):
        own[ends[1:] + (texts - 1) * DEPTH + repeat] = False
    return runs[own], ends + np.arange(len(ends))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of several sorted parts, with the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[new], np.add.reduceat(counts[order], new) if len(new) else counts


def _count_keys(batches):
    """``(is_run, key, count)``: distinct words and runs with their number in training texts, summed over large parts of a task.

    A word's key is its hash; the end of a text has key 0.
    """
    parts: tuple[list, list] = [], []
    batch_of = lambda kind, keys, counts: pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(keys), bool(kind))), pa.array(keys), pa.array(counts)], ["is_run", "key", "count"])
    for batch in batches:
        trained = ~batch.column("held_out").to_numpy(zero_copy_only=False)
        parts[0].append((np.zeros(1, dtype=np.int64), np.array([trained.sum()])))
        for chunk in wb.chunks(batch.column("text")):
            w = wb.words(chunk, lower=True)
            for kind, (keys, bounds) in enumerate(((w.hashes.view(np.int64), w.bounds), byte_runs(chunk, w))):
                learnt = np.repeat(trained[chunk.first:chunk.last], np.diff(bounds))
                others = np.unique(keys[~learnt], return_counts=True)[0]
                parts[kind].extend([np.unique(keys[learnt], return_counts=True), (others, np.zeros(len(others), dtype=np.int64))])
                if sum(len(keys) for keys, _ in parts[kind][1:]) > HELD_RUNS:
                    parts[kind][:] = [_summed(parts[kind])]
                    if len(parts[kind][0][0]) > 4 * HELD_RUNS:
                        yield batch_of(kind, *parts[kind].pop())
    for kind in range(2):
        if parts[kind]:
            yield batch_of(kind, *_summed(parts[kind]))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, by Stirling's series."""
    y, product = x + 8, x.copy()
    for i in range(1, 8):
        product *= x + i
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - np.log(product)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that Krichevsky-Trofimov estimates give to so many zeros and ones."""
    result = np.zeros(zeros.shape)
    some = zeros + ones > 0
    a, b = zeros[some].astype(float), ones[some].astype(float)
    result[some] = _log_gamma(a + 0.5) + _log_gamma(b + 0.5) - _log_gamma(a + b + 1) - math.log(math.pi)
    return result


class Level:
    """All nodes of one depth for one decision: their estimate of a one, and its share in the mixture with longer contexts."""

    def __init__(self, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        """``below``: the summed log weights of each node's longer contexts; None at the greatest depth."""
        self.seen = zeros + ones > 0
        self.one = (ones + 0.5) / (zeros + ones + 1)
        own = _log_estimate(zeros, ones)
        self.weight = own if below is None else np.logaddexp(own, below) - LOG2
        self.share = np.ones_like(own) if below is None else np.exp(own - LOG2 - self.weight)

    def descend(self, mixed: np.ndarray, left: np.ndarray, above: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What passes down to longer contexts, from what came down: the mixture so far, the share left, the full prediction."""
        full = np.where(self.seen, mixed + left * self.one, above)
        mixed = np.where(self.seen, mixed + left * self.share * self.one, above)
        return mixed, np.where(self.seen, left * (1 - self.share), 0), full


class Subtrees:
    """The nodes of depth 2 and more above some sorted runs."""

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        self.rows = [(runs, counts, None)]  # deepest first: runs, counts, and the place of each deeper run among them
        for _ in range(DEPTH - 2):
            runs, counts, _ = self.rows[-1]
            shorter, place = np.unique((runs >> 16 << 8) | (runs & 255), return_inverse=True)
            self.rows.append((shorter, np.bincount(place, counts, len(shorter)).astype(np.int64), place))

    def levels(self, bit: int) -> tuple[list[Level], list[np.ndarray], np.ndarray]:
        """Levels for one of the eight decisions, deepest first; the node above each node; and the node of each run."""
        levels, ups, below, nodes, lowest = [], [], None, None, None
        for runs, counts, place in self.rows:
            prefix = runs >> (8 - bit)
            new = np.concatenate([[True], prefix[1:] != prefix[:-1]])
            begins, own = np.flatnonzero(new), np.cumsum(new) - 1
            total, ones = np.add.reduceat(counts, begins), np.add.reduceat(counts * ((runs >> (7 - bit)) & 1), begins)
            if levels:
                up = np.zeros(len(levels[-1].one), dtype=np.int64)
                up[nodes] = own[place]
                ups.append(up)
                below = np.bincount(up, levels[-1].weight, len(begins))
            levels.append(Level(total - ones, ones, below))
            nodes, lowest = own, own if lowest is None else lowest
        # A node of depth 2 hangs below its nearest byte, at the same decision.
        top = self.rows[-1][0]
        slots = np.zeros(len(levels[-1].one), dtype=np.int64)
        slots[nodes] = (top >> 16 << 8) | ((256 | (top & 255)) >> (8 - bit))
        return levels, [*ups, slots], lowest


def _whole_subtrees(batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs and counts of a task, sorted by run, cut only where the two nearest bytes change."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        if batch.num_rows:
            runs, counts = batch.column("run").to_numpy(), batch.column("count").to_numpy()
            area = runs >> (8 * (DEPTH - 1))
            if size + len(runs) > HELD_RUNS:
                cut = int(np.searchsorted(area, area[-1]))
                if cut or (held and held[-1][0][-1] >> (8 * (DEPTH - 1)) != area[0]):
                    yield tuple(np.concatenate(x) for x in zip(*held, (runs[:cut], counts[:cut])))
                    runs, counts, held, size = runs[cut:], counts[cut:], [], 0
            held.append((runs, counts))
            size += len(runs)
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def _weigh(batches):
    """For each nearest byte: counts of the bytes after it, and the log weights below its 255 decisions."""
    below, counts = np.zeros(1 << 16), np.zeros(1 << 16, dtype=np.int64)
    for runs, n in _whole_subtrees(batches):
        trees = Subtrees(runs, n)
        top, sums, _ = trees.rows[-1]
        np.add.at(counts, (top >> 16 << 8) | (top & 255), sums)
        for bit in range(8):
            levels, ups, _ = trees.levels(bit)
            below += np.bincount(ups[-1], levels[-1].weight, 1 << 16)
    slots = np.flatnonzero((below != 0) | (counts > 0))
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(below[slots]), pa.array(counts[slots])], ["slot", "below", "count"])


def _top(slots: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the root and the contexts of one byte pass down to each decision of each context."""
    below, tree = np.zeros((256, 256)), np.zeros((256, 512))
    at = slots.column("slot").to_numpy()
    below.flat[at] = slots.column("below").to_numpy()
    tree[at >> 8, 256 + (at & 255)] = slots.column("count").to_numpy()
    for i in range(255, 0, -1):
        tree[:, i] = tree[:, 2 * i] + tree[:, 2 * i + 1]
    zeros, ones = tree[:, 0::2], tree[:, 1::2].copy()
    zeros, ones = np.where(np.arange(256) > 0, zeros, 0), np.where(np.arange(256) > 0, ones, 0)
    first = Level(zeros, ones, below)
    root = Level(zeros.sum(axis=0), ones.sum(axis=0), first.weight.sum(axis=0))
    return tuple(x.ravel() for x in first.descend(*root.descend(np.zeros(256), np.ones(256), np.full(256, 0.5))))


def _score_runs(top: tuple[np.ndarray, np.ndarray, np.ndarray]):
    """``(run, score)``: log10 probability of the last byte of each run after the others."""
    def score(batches):
        for runs, counts in _whole_subtrees(batches):
            trees, scores = Subtrees(runs, counts), np.zeros(len(runs))
            for bit in range(8):
                levels, ups, lowest = trees.levels(bit)
                passed = top
                for level, up in zip(reversed(levels), reversed(ups)):
                    passed = level.descend(*(x[up] for x in passed))
                one = passed[2][lowest]
                scores += np.log10(np.where((runs >> (7 - bit)) & 1, one, 1 - one))
            for at in range(0, len(runs), 1 << 16):
                yield pa.RecordBatch.from_arrays([pa.array(runs[at:at + (1 << 16)]), pa.array(scores[at:at + (1 << 16)])], ["run", "score"])
    return score


def count_keys(texts: DataFrame) -> DataFrame:
    """``(is_run, key, count)`` for every distinct word and run of bytes in ``texts(held_out, text)``, ready to be weighed."""
    area = F.when(F.col("is_run"), F.shiftright("key", 8 * (DEPTH - 1))).otherwise(F.col("key")).alias("area")
    return saved(texts.mapInArrow(_count_keys, "is_run boolean, key long, count long").repartition(area).groupBy(area, "is_run", "key")
                 .agg(F.sum("count").alias("count")).select("is_run", "key", "count").sortWithinPartitions("is_run", "key"))


def run_scores(keys: DataFrame) -> DataFrame:
    """``(run, score)`` for every run of ``count_keys``."""
    runs = keys.where("is_run").select(F.col("key").alias("run"), "count")
    slots = runs.mapInArrow(_weigh, "slot long, below double, count long").groupBy("slot").agg(F.sum("below").alias("below"), F.sum("count").alias("count"))
    return runs.mapInArrow(_score_runs(_top(slots.toArrow())), "run long, score double")


class Lookup:
    """Values of keys that are all known.

    A key that shares its slot of a table with no other needs no comparison; the others have slots in a further, smaller table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.tables: list[np.ndarray] = []
        while len(keys):
            size = 1 << (2 * len(keys)).bit_length()
            slots = self._slots(keys, len(self.tables), size)
            alone = np.bincount(slots, minlength=size)[slots] == 1
            table = np.full(size, np.nan)
            table[slots[alone]] = values[alone]
            self.tables.append(table)
            keys, values = keys[~alone], values[~alone]

    @staticmethod
    def _slots(keys: np.ndarray, number: int, size: int) -> np.ndarray:
        return (wb.mix(keys.view(np.uint64) + np.uint64(number)) & np.uint64(size - 1)).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        result, open_ = np.zeros(len(keys)), np.arange(len(keys))
        for number, table in enumerate(self.tables):
            found = table[self._slots(keys, number, len(table))]
            result[open_] = found
            missing = np.isnan(found)
            open_, keys = open_[missing], keys[missing]
        return result


def _chunks(table: pa.Table, limit: int = wb.CHUNK_BYTES) -> Iterator[wb.Chunk]:
    """Chunks of the texts of a block, without a copy of the whole block."""
    for part in table.column("text").chunks:
        yield from wb.chunks(part, limit)


def _distinct(parts: list[np.ndarray]) -> np.ndarray:
    """Distinct keys of several parts, sorted."""
    keys = np.concatenate(parts)
    keys.sort()
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]]


def _block_keys(table: pa.Table) -> pa.Table:
    """The distinct words and runs of a block of documents."""
    parts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for chunk in _chunks(table):
        w = wb.words(chunk, lower=True)
        for held, keys in zip(parts, (w.hashes.view(np.int64), byte_runs(chunk, w)[0])):
            held.append(_distinct([keys]))
            if sum(map(len, held[1:])) > 4 * HELD_RUNS:
                held[:] = [_distinct(held)]
    words, runs = map(_distinct, parts)
    return pa.table({"block": pa.array(np.full(len(words) + len(runs), table.column("block")[0].as_py()), pa.int64()),
                     "is_run": pa.array(np.arange(len(words) + len(runs)) >= len(words)), "key": pa.array(np.concatenate([words, runs]))})


def _score_block(ends: int, trained: int, distinct: int):
    """Sums over the tokens and bytes of each document, from the values of the block's distinct words and runs."""
    def run(documents: pa.Table, values: pa.Table) -> pa.Table:
        is_run = values.column("is_run").to_numpy()
        key, value = values.column("key").to_numpy(), values.column("value").to_numpy()
        counts, scores, per_token = Lookup(key[~is_run], value[~is_run]), Lookup(key[is_run], value[is_run]), math.log10(trained + distinct + 1)
        del is_run, key, value
        total = lambda x, bounds: np.diff(np.concatenate([[0], np.cumsum(x)])[bounds])
        sums = []
        for chunk in _chunks(documents, LOOKUP_BYTES):
            w = wb.words(chunk, lower=True)
            count, tokens = counts[w.hashes.view(np.int64)], np.diff(w.bounds) + 1
            runs, bounds = byte_runs(chunk, w)
            sums.append((tokens, total(count > 0, w.bounds) + (ends > 0), total(np.log10(count + 1), w.bounds) + math.log10(ends + 1) - tokens * per_token,
                         total(scores[runs], bounds), np.diff(bounds)))
        tokens, known, base_score, score, size = map(np.concatenate, zip(*sums))
        return pa.table({"doc_id": documents.column("doc_id"), "held_out": documents.column("held_out"), "n_tokens": pa.array(tokens, pa.int64()),
                         "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array(np.full(len(tokens), trained), pa.int64()),
                         "base_score": pa.array(base_score, pa.float64()), "score": pa.array(score, pa.float64()),
                         "bits_per_byte": pa.array(-score / size * math.log2(10), pa.float64())})
    return run


def score_texts(documents: DataFrame) -> DataFrame:
    """Scores of every row of ``documents(doc_id, text, held_out)``, learnt from rows that are not held out.

    Tokens are the words (cut at U+0020 and U+0009 to U+000D, A-Z lower-cased) and one end.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens: c the token's count, N all, V
    distinct training tokens.  ``score`` is the model's log10 probability of the text, byte by byte in
    order, and ``bits_per_byte`` the code length that follows.  ``n_known`` counts tokens with c > 0.
    Null and empty texts are one end token; a null ``held_out`` counts as false.  Repeated rows, rows without
    an id and further columns do no harm: each row is learnt from and scored, and only the three columns are read.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce("held_out", F.lit(False)).alias("held_out"))
    keys = count_keys(rows.select("held_out", "text"))
    words = keys.where("not is_run")
    totals = words.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count_if(F.col("count") > 0).alias("v"),
                       F.coalesce(F.sum(F.when(F.col("key") == 0, F.col("count"))), F.lit(0)).alias("ends")).first()
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    values = words.select("is_run", "key", F.col("count").cast("double").alias("value")).union(run_scores(keys).select(F.lit(True), "run", "score"))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, -(-size // BLOCK_BYTES)))))
    found = blocked.groupBy("block").applyInArrow(_block_keys, "block long, is_run boolean, key long").join(values, ["is_run", "key"])
    return blocked.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        _score_block(totals.ends, totals.n, totals.v),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
