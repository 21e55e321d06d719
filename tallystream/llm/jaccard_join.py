"""Exact similarity join of documents on word shingles, without comparing all pairs.

A document is the set of its distinct word shingles.  Two documents link when
their Jaccard similarity reaches a percentage.  Shingles are ordered by hash,
and the sets fall into two groups by size:

* **small sets** enumerate fixed-size subsets: every pair of shingles among
  their first few.  Linked small sets always share such a pair, and unrelated
  ones hardly ever do.
* **large sets** enter their first shingles in inverted lists, which are scanned.
  Small sets that are close enough in size to a large set enter them too.

The boundary between the groups is the size at which enumerating and scanning
together cost the fewest list entries, from the histogram of set sizes.

Lists that many documents share (a common passage, a large group of copies) are
never expanded into pairs.  Each document enters more shingles than it needs, so
these long lists can be left out.  What is left are documents that consist mostly
of common shingles: those that share long lists form families, and a search in
blocks of each family finds their links without writing pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.llm.graph import components, saved
from tallystream.session import ship_package

LONG_LIST = 32  # a list with more documents than this is not expanded into pairs
BLOCK_SHINGLES = 1_000_000  # of a family's documents that are searched together, about half
PAIR_STEP = np.uint64(0xA24BAED4963EE407)


def _needed(n, percent: int):
    """Shingles, in hash order, of which one at least is shared with any linked set."""
    return n - -(-percent * n // 100) + 1


def _spare(first):
    """Further shingles that are entered, so that as many common ones can be left out.

    A passage of a hundred words puts about twenty common shingles among the
    first of a document of any length, hence the constant part.
    """
    return 24 + first // 8


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text with fewer words than ``size`` has its whole word sequence as one shingle.
    """
    for chunk in wb.chunks(texts):
        w = wb.words(chunk, lower=True)
        windows = wb.window_hashes(w.hashes, size)
        for a, b in zip(w.bounds[:-1], w.bounds[1:]):
            if b - a >= size:
                yield np.unique(windows[a:b - size + 1])
            else:
                yield wb.window_hashes(w.hashes[a:b], b - a) if b > a else windows[:0]


def list_keys(shingles: np.ndarray, boundary: int, percent: int) -> np.ndarray:
    """Keys of the lists that a set enters: even keys stand for subsets, odd keys for single shingles."""
    n = len(shingles)
    first, keys = _needed(n, percent), []
    if n <= boundary:
        head = shingles[:first + 1]
        i, j = np.triu_indices(len(head), 1)
        keys.append(wb.mix(head[i] * PAIR_STEP + head[j]) & ~np.uint64(1))
    if 100 * n >= percent * boundary:
        keys.append(shingles[:first + _spare(first)] | np.uint64(1))
    return np.concatenate(keys)


def _summaries(size: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            keys = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.binary())],
                ["doc_id", "n_shingles", "set_key"])
    return run


def _entries(size: int, boundary: int, percent: int):
    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            keys = [list_keys(s, boundary, percent) if len(s) else s for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(ids, [len(k) for k in keys]))],
                ["key", "doc_id"])
    return run


def _shingles(size: int):
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), size))
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["doc_id", "shingles"])
    return run


def choose_boundary(sizes: DataFrame, percent: int, largest: int = 200) -> int:
    """The set size up to which enumerating subsets costs less than scanning lists.

    ``sizes`` has one row per document with ``n_shingles``.  An entry of a single
    shingle counts twice: it is written, and it is scanned against other sets.
    """
    counts = {r.n: r.c for r in sizes.groupBy(F.least("n_shingles", F.lit(2 * largest)).alias("n")).agg(F.count("*").alias("c")).collect()}

    def cost(boundary: int) -> int:
        total = 0
        for n, c in counts.items():
            first = _needed(n, percent)
            total += c * first * (first + 1) // 2 if n <= boundary else 0
            total += 2 * c * (first + _spare(first)) if 100 * n >= percent * boundary else 0
        return total
    return min(range(0, largest + 1), key=cost)


def _close(a: str, b: str, percent: int) -> Column:
    """Whether two set sizes allow a link."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _family_links(percent: int):
    """Links that connect the documents of one group of whole shingle sets, by breadth-first search.

    Only documents that no link has reached yet are counted against, so groups of
    copies cost little more than reading them.
    """
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        column = table.column("shingles").combine_chunks()
        ends, values = column.offsets.to_numpy(), column.flatten().to_numpy()
        ends = ends - ends[0]
        _, values = np.unique(values, return_inverse=True)
        sizes, owner = np.diff(ends), np.repeat(np.arange(len(ids)), np.diff(ends))
        open_, found, queue = np.ones(len(ids), dtype=bool), [], []

        def index():
            kept = np.flatnonzero(open_[owner])
            order = kept[np.argsort(values[kept], kind="stable")]
            return owner[order], np.searchsorted(values[order], np.arange(values.max() + 2)), open_.sum()
        docs, lists, indexed = index()
        for seed in range(len(ids)):
            if not open_[seed]:
                continue
            open_[seed] = False
            queue.append(seed)
            while queue:
                at = queue.pop()
                if 2 * open_.sum() < indexed:
                    docs, lists, indexed = index()
                own = values[ends[at]:ends[at + 1]]
                starts, lengths = lists[own], lists[own + 1] - lists[own]
                places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
                common = np.bincount(docs[places], minlength=len(ids))
                near = np.flatnonzero(open_ & (common > 0) & (100 * common >= percent * (sizes + sizes[at] - common)))
                open_[near] = False
                queue.extend(near.tolist())
                found += [(ids[at], ids[i]) for i in near]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})
    return run


def similar_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``documents(doc_id, text)``.

    Documents link when ``100 * |intersection| >= percent * |union|`` of their
    distinct ``size``-word shingles (A-Z lower-cased, words cut at white space).
    ``component_id`` is the smallest ``doc_id`` reachable by links.  A text
    without words has no shingles and links with nothing.  Rows that repeat a
    ``doc_id`` count as one document holding any of their texts; a row without
    a ``doc_id`` takes no part and has a null component.  Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summary = saved(docs.mapInArrow(_summaries(size), "doc_id long, n_shingles long, set_key binary"))
    # Documents with the same set are one from here on.
    first = summary.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    first = saved(first)
    boundary = choose_boundary(first.select(F.col("n").alias("n_shingles")), percent)

    entries = docs.where("doc_id is not null").mapInArrow(_entries(size, boundary, percent), "key long, doc_id long")
    shared = entries.groupBy("key").count().where("count > 1").select("key")
    entries = saved(entries.join(shared, "key").distinct().join(first.select("doc_id", "n"), "doc_id"))
    lengths = entries.groupBy("key").agg(F.count("*").alias("length")).where("length > 1")
    entries = entries.join(lengths, "key").withColumn("subset", F.col("key") % 2 == 0)
    # A document with more long lists than its smallest possible partner has spare shingles is "common":
    # only a link between two such documents can be missed in the short lists.
    subset = entries.groupBy("doc_id", "subset").agg(
        F.count_if(F.col("length") > LONG_LIST).alias("long"), F.first("n").alias("n"))
    # Linked short sets may have fewer shingles in common than were entered to spare.
    subset = subset.withColumn("spare", F.when(F.col("subset"), 0).otherwise(F.least(
        _spare_column(F.floor(percent * F.col("n") / 100), percent), F.ceil(percent * F.col("n") / 100) - 1)))
    entries = saved(entries.join(subset.drop("n"), ["doc_id", "subset"]).withColumn("common", F.col("long") > F.col("spare")))

    def side(name: str) -> DataFrame:
        return entries.where(F.col("length") <= LONG_LIST).select(
            "key", "subset", *(F.col(c).alias(f"{c}_{name}") for c in ("doc_id", "n", "long", "spare")))

    least_shared = F.when(F.col("subset"), 1).otherwise(F.greatest(
        F.lit(1), F.least("spare_a", "spare_b") + 1 - F.least("long_a", "long_b")))
    pairs = saved(side("a").join(side("b"), ["key", "subset"])
                  .where((F.col("doc_id_a") < F.col("doc_id_b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
                  .groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"), "subset")
                  .agg(F.count("*").alias("shared"), F.first(least_shared).alias("least_shared"))
                  .where("shared >= least_shared").select("a", "b").distinct())

    long = entries.where(F.col("common") & (F.col("length") > LONG_LIST))
    heads = long.groupBy("key").agg(F.min("doc_id").alias("b"))
    families = components(long.join(heads, "key").select(F.col("doc_id").alias("a"), "b"))
    families = saved(families.join(first.select(F.col("doc_id").alias("node"), "n"), "node"))
    blocks = families.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))

    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(families.select("node")).distinct()
    sets = saved(docs.join(ids, "doc_id", "left_semi").mapInArrow(_shingles(size), "doc_id long, shingles array<long>"))
    compared = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
                .withColumn("both", F.size(F.array_intersect("x", "y")))
                .where(100 * F.col("both") >= percent * (F.size("x") + F.size("y") - F.col("both"))).select("a", "b"))
    # Every two blocks of a family meet in one group.
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: i != F.col("own"))))
    within = (families.join(blocks, "component").withColumnRenamed("node", "doc_id").withColumn("own", own)
              .select("doc_id", "component", "own", other.alias("other"))
              .select("doc_id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .join(sets, "doc_id").groupBy("component", "i", "j").applyInArrow(_family_links(percent), "a long, b long"))
    found = components(compared.union(within))
    return (summary.join(first.select("set_key", F.col("doc_id").alias("node")), "set_key", "left")
            .join(found, "node", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id")).alias("component_id")))


def _spare_column(n: Column, percent: int) -> Column:
    """:func:`_spare` of a set of ``n`` shingles, as a column."""
    return 24 + F.floor((n - F.ceil(percent * n / 100) + 1) / 8)
