"""Exact search for the vectors with the highest inner products, by aggregation of sorted lists.

Every component has a list of all vectors, sorted by its value.  All lists are read from the end that
suits the sign of the query's component, a run at a time and never at a chosen place.  What has been read is exact; what
has not been read lies between the value reached and the far end of its list.  That bounds the score of every vector from
below and above.  A vector whose upper bound is under the k-th best lower bound cannot qualify any more, and reading stops when
few others are left.  Their scores are then resolved in whole numbers, so results are exact.

Vectors are packed into blocks, and queries into chunks.  Each task keeps one block, builds its lists once and
passes the chunks of queries through them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.llm.graph import saved
from tallystream.session import ship_package

BLOCK_ROWS = 1 << 15
CHUNK_ROWS = 1 << 10
PART_ROWS = 1 << 11  # vectors that share one set of sorted lists
DEPTHS = (0.5, 0.75, 0.875)  # share of every list that is read after each run
OPEN_SHARE = 0.02  # reading on costs more than resolving this share of the scores
LARGEST = 2.0 ** 31  # square root of the largest score

PACKED = "dims int, ids binary, vectors binary"


def _whole_numbers(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, numbers)`` of the usable vectors of a column, for each length of vector."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == n)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, n)  # a null becomes NaN
        usable = np.isfinite(values).all(axis=1)
        with np.errstate(over="ignore", invalid="ignore"):
            values = np.floor(values * float(scale))
            usable &= np.sqrt((values * values).sum(axis=1)) < LARGEST
        yield rows[usable], values[usable].astype(np.int64)


def _pack(size: int, scale: int):
    """Vectors of equal length as blocks of up to ``size``, in the smallest integers that hold them."""
    def packed(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        matrix = np.concatenate(vectors)
        kind = next(k for k in ("<i2", "<i4", "<i8") if np.abs(matrix).max() <= np.iinfo(k).max)
        return pa.RecordBatch.from_arrays(
            [pa.array([matrix.shape[1]], pa.int32()), pa.array([np.concatenate(ids).astype("<i8").tobytes()], pa.binary()),
             pa.array([matrix.astype(kind).tobytes()], pa.binary())], ["dims", "ids", "vectors"])

    def run(batches: Iterable[pa.RecordBatch]):
        waiting = defaultdict(lambda: ([], []))
        for batch in batches:
            all_ids = batch.column("vec_id").to_numpy()
            for rows, numbers in _whole_numbers(batch.column("vector"), scale):
                for at in range(0, len(rows), size):
                    ids, vectors = waiting[numbers.shape[1]]
                    ids.append(all_ids[rows[at:at + size]])
                    vectors.append(numbers[at:at + size])
                    if sum(map(len, ids)) >= size:
                        yield packed(*waiting.pop(numbers.shape[1]))
        for ids, vectors in waiting.values():
            yield packed(ids, vectors)
    return run


def _unpack(dims: int, ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype="<i8")
    return ids, np.frombuffer(vectors, dtype=f"<i{len(vectors) // (len(ids) * dims)}").reshape(-1, dims).astype(np.int64)


class SortedLists:
    """The sorted lists of a few vectors: one for each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.sort(vectors, axis=0)

    def bounds(self, queries: np.ndarray, depth: float, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after ``depth`` of each list has been read.

        Components above zero read their lists from the largest value down, the others from the smallest up.
        """
        read = min(int(depth * len(self.ids)), len(self.ids) - 1)
        smallest, largest = self.lists[0], self.lists[-1]
        down, up = self.lists[-1 - read], self.lists[read]
        x = self.vectors
        above, below = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
        upper = above @ np.maximum(x, down).T.astype(kind) + below @ np.minimum(x, up).T.astype(kind)
        lower = above @ np.where(x >= down, x, smallest).T.astype(kind) + below @ np.where(x <= up, x, largest).T.astype(kind)
        return lower, upper


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    if values.shape[1] < k:
        return np.full(len(values), -np.inf)
    return np.partition(values, -k, axis=1)[:, -k]


def _search(part: SortedLists, query_ids: np.ndarray, queries: np.ndarray, needed: np.ndarray, k: int):
    """``(query, vector, score)`` of all vectors that may be among the k best; ``needed`` are scores already reached."""
    largest = np.abs(queries).sum(axis=1).max() * float(np.abs(part.vectors).max())
    # Whole numbers up to these sizes are exact; beyond them bounds are widened by the rounding error.
    kind = np.float32 if largest < 2 ** 24 else np.float64
    slack = 0.0 if largest < 2 ** 53 else largest * queries.shape[1] * 2.0 ** -50
    own = query_ids[:, None] == part.ids[None, :]
    for depth in DEPTHS:
        lower, upper = part.bounds(queries, depth, kind)
        lower[own] = -np.inf
        needed = np.maximum(needed, _kth_largest(lower, k) - slack)
        open_ = (upper + slack >= needed[:, None]) & ~own
        if np.count_nonzero(open_) <= OPEN_SHARE * open_.size:
            break
    at, which = np.nonzero(open_)
    scores = np.empty(len(at), dtype=np.int64)
    for i in range(0, len(at), 1 << 16):
        j = slice(i, i + (1 << 16))
        scores[j] = np.einsum("ij,ij->i", queries[at[j]], part.vectors[which[j]])
    return at, part.ids[which], scores


def _best(at: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int):
    """The k best of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, at))
    at, ids, scores = at[order], ids[order], scores[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    return at[rank < k], ids[rank < k], scores[rank < k]


def _search_blocks(k: int):
    def run(batches: Iterable[pa.RecordBatch]):
        current, parts = None, []
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names if name not in ("ids", "vectors")}
                if row["block"] != current:
                    ids, vectors = _unpack(row["dims"], batch.column("ids")[i].as_py(), batch.column("vectors")[i].as_py())
                    current = row["block"]
                    parts = [SortedLists(ids[j:j + PART_ROWS], vectors[j:j + PART_ROWS]) for j in range(0, len(ids), PART_ROWS)]
                query_ids, queries = _unpack(row["dims"], row["query_ids"], row["queries"])
                best = tuple(np.empty(0, dtype=np.int64) for _ in range(3))
                needed = np.full(len(queries), -np.inf)
                for part in parts:
                    found = _search(part, query_ids, queries, needed, k)
                    best = _best(*(np.concatenate(pair) for pair in zip(best, found)), k)
                    counts = np.bincount(best[0], minlength=len(queries))
                    full = counts == k
                    needed[full] = best[2][np.cumsum(counts)[full] - 1]
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[best[0]]), pa.array(best[1]), pa.array(best[2])],
                                                 ["query_id", "vec_id", "score"])
    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows of ``vectors(vec_id, vector)`` that suit each query best.

    A component x counts as ``floor(scale * x)``, and the score is the inner product of these whole numbers.  Equal
    scores rank by ``vec_id``.  A query never finds rows with its own id; with fewer than ``k`` others it gets them all.
    Vectors that are null or empty, or hold a null or non-finite component, take no part, nor do rows without an id and vectors so
    long (2 ** 31 after scaling) that a score might not fit in 64 bits.  Only vectors with as many components as the
    query are compared.  Rows that repeat an id are candidates one by one; of queries that repeat an id the
    smallest vector counts.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    named = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector")]
    wanted = queries.select(*named).where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    chunks = wanted.mapInArrow(_pack(CHUNK_ROWS, scale), PACKED).withColumnsRenamed({"ids": "query_ids", "vectors": "queries"})
    blocks = vectors.select(*named).where("vec_id is not null").mapInArrow(_pack(BLOCK_ROWS, scale), PACKED)
    blocks = saved(blocks.withColumn("part", F.spark_partition_id()).withColumn("block", F.monotonically_increasing_id()))
    last = blocks.agg(F.max("part")).first()[0]
    if last is None:
        last = -1
    # Every chunk goes to every part once.
    parts = F.sequence(F.lit(0), F.lit(last)) if last >= 0 else F.array().cast("array<int>")
    sent = chunks.withColumn("part", F.explode(parts))
    pairs = blocks.join(sent.hint("shuffle_merge"), ["part", "dims"])
    found = pairs.select("block", "dims", "ids", "vectors", "query_ids", "queries").mapInArrow(
        _search_blocks(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
