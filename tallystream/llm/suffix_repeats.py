"""Removal of passages that occur more than once, with a suffix tree split by prefixes.

The tree holds the suffixes that start at every word, down to the depth of one
window (35 words).  Its nodes at that depth with two or more suffixes are the repeated
windows.  It is never built as a whole:

* Suffixes are dealt out by a short prefix.  So that neighbouring suffixes travel
  together, the prefix of a suffix is the rarest-looking (smallest hash) run of
  ``ANCHOR_WORDS`` words in its window; equal windows always choose the same run.
  One row holds all neighbours with one prefix.
* Prefixes that occur once are leaves above the depth of interest and are dropped.
* Groups that fit in memory are built there: sorted suffixes, equal neighbours
  being one deep node.
* Larger groups are split by a longer prefix, the whole window.  All suffixes of
  such a part lie in one node, so counting them is enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.llm.graph import saved
from tallystream.session import ship_package

ANCHOR_WORDS = 8
LARGE_GROUP = 20_000  # rows of one short prefix
PLACE_BITS = np.uint64((1 << 24) - 1)
RUNS = "prefix long, row_key long, first int, labels binary"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _binary(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """A binary array whose values are the consecutive stretches of ``data``."""
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())])


def _suffix_runs(window: int):
    """Rows of neighbouring suffixes that share a prefix; ``labels`` has the whole hash of each window."""
    def run(batches):
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for chunk in wb.chunks(batch.column("text")):
                words = wb.words(chunk)
                n = len(words.hashes)
                if n < window:
                    continue
                labels = wb.window_hashes(words.hashes, window)
                grams = wb.window_hashes(words.hashes, min(ANCHOR_WORDS, window))
                placed = (grams & ~PLACE_BITS) | (np.arange(len(grams), dtype=np.uint64) & PLACE_BITS)
                at = np.arange(len(labels))
                anchor = at + ((_sliding_min(placed, len(grams) - len(labels) + 1) - at.astype(np.uint64)) & PLACE_BITS).astype(np.int64)
                text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
                inside = np.flatnonzero(text[:len(labels)] == text[window - 1:])
                if not len(inside):
                    continue
                new = np.concatenate([[True], (np.diff(inside) > 1) | (np.diff(anchor[inside]) != 0)])
                new[1:] |= np.diff(text[inside]) != 0
                begin = np.flatnonzero(new)
                first, owner = inside[begin], text[inside[begin]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[anchor[first]].view(np.int64)), pa.array(keys[chunk.first + owner]),
                     pa.array((first - words.bounds[owner]).astype(np.int32)),
                     _binary(np.diff(np.append(begin, len(inside))) * 8, labels[inside].astype("<u8"))],
                    ["prefix", "row_key", "first", "labels"])
    return run


def _suffixes(batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, ...]:
    """Prefix, row, first word and label of every suffix in some rows."""
    labels = [np.frombuffer(x, dtype="<u8") for x in batch.column("labels").to_pylist()]
    counts = np.array([len(x) for x in labels])
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    column = lambda name: np.repeat(batch.column(name).to_numpy(), counts)
    return column("prefix"), column("row_key"), column("first") + step, np.concatenate(labels)


def _deep_nodes(window: int):
    """``(row_key, first, last)`` of words under repeated windows; each prefix's rows follow each other."""
    def build(table: pa.Table) -> pa.RecordBatch:
        _, row, first, label = _suffixes(table)  # equal windows have equal prefixes
        order = np.argsort(label)
        same = label[order][1:] == label[order][:-1]
        deep = np.zeros(len(label), dtype=bool)
        deep[order[1:][same]] = deep[order[:-1][same]] = True
        row, first = row[deep], first[deep]
        # Neighbouring windows become one stretch.
        begin = np.flatnonzero(np.concatenate([[True], (np.diff(first) != 1) | (row[1:] != row[:-1])])[:len(row)])
        last = first[np.append(begin[1:], len(row))[:len(begin)] - 1] + window
        return pa.RecordBatch.from_arrays([pa.array(row[begin]), pa.array(first[begin].astype(np.int32)), pa.array(last.astype(np.int32))],
                                          ["row_key", "first", "last"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            prefix = batch.column("prefix").to_numpy()
            cut = int(np.flatnonzero(prefix == prefix[-1])[0])
            if cut or (held and held[-1].column("prefix")[-1].as_py() != prefix[0]):
                yield build(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield build(pa.Table.from_batches(held))
    return run


def _single(batches):
    for batch in batches:
        if batch.num_rows:
            prefix, row, first, label = _suffixes(batch)
            yield pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(row), pa.array(first.astype(np.int32)), pa.array(label.view(np.int64))],
                                             ["prefix", "row_key", "first", "label"])


def _cut(batches):
    """Texts without the stretches ``cuts``, words joined by one space."""
    for batch in batches:
        counts, texts = [], []
        for chunk in wb.chunks(batch.column("text")):
            for i, cuts in enumerate(batch.column("cuts").slice(chunk.first, chunk.last - chunk.first).to_pylist()):
                words = chunk.text(i).split()  # bytes.split() cuts at U+0020 and U+0009 to U+000D
                kept, at = (words, 0) if not cuts else ([], 0)
                for cut in cuts or ():
                    kept += words[at:cut["first"]] if cut["first"] > at else []
                    at = max(at, cut["last"])
                kept = kept + words[at:] if cuts else kept
                counts.append((len(words), len(words) - len(kept)))
                texts.append(b" ".join(kept))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in counts], pa.int64()), pa.array([r for _, r in counts], pa.int64()),
                                          pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)``: every word under a repeated window removed.

    Words are cut at U+0020 and U+0009 to U+000D and compared as they are.  A window
    is repeated if its words also start anywhere else, in the same text or another;
    all its occurrences are removed.  Kept words are joined by one space.  Null and empty texts
    have no words.  A row that occurs twice repeats itself; null ids are handled like any other.
    """
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("row_key", F.xxhash64("doc_id", "text"))
    runs = rows.select("row_key", "text").mapInArrow(_suffix_runs(window), RUNS)
    prefixes = runs.groupBy("prefix").agg(F.count("*").alias("rows")).where("rows > 1")
    branches = saved(runs.join(prefixes, "prefix"))
    small = (branches.where(F.col("rows") <= LARGE_GROUP).select("prefix", "row_key", "first", "labels").repartition("prefix")
             .sortWithinPartitions("prefix", "row_key", "first").mapInArrow(_deep_nodes(window), "row_key long, first int, last int"))
    single = branches.where(F.col("rows") > LARGE_GROUP).select("prefix", "row_key", "first", "labels").mapInArrow(
        _single, "prefix long, row_key long, first int, label long")
    nodes = single.groupBy("prefix", "label").agg(F.count("*").alias("n")).where("n > 1").select("prefix", "label")
    large = single.join(nodes, ["prefix", "label"]).select("row_key", "first", (F.col("first") + window).alias("last"))
    cuts = small.union(large).groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("cuts"))
    return rows.join(cuts, "row_key", "left").select("doc_id", "text", "cuts").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")
