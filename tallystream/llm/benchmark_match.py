"""Search of documents for passages of test items, with block shift tables.

Every run of ``window`` consecutive words of an item is a pattern.  Documents are
scanned with one table per pattern length: the last few words at a position (a
*block*) give the number of words that can be skipped because no pattern has that
block any earlier.  Where nothing can be skipped, the block's bucket holds
the patterns that end with it, and their words are compared one by one.  Many stretches
of text are scanned side by side, one step at a time.

Items are read in groups of bounded size, and the documents are scanned once for
each group, so the tables that tasks hold do not grow with the items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm import wordbytes as wb
from tallystream.session import ship_package

GROUP_BYTES = 8 << 20  # of item texts whose patterns are searched together
BLOCK_WORDS = 3
STRETCH = 256  # words scanned by one cursor
TABLE_BITS = 20


class Patterns:
    """Distinct patterns of one length, their shift table and suffix buckets."""

    def __init__(self, rows: np.ndarray, items: np.ndarray):
        self.length = rows.shape[1]
        self.block = min(BLOCK_WORDS, self.length)
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        ends = wb.window_hashes(rows[:, self.length - self.block:].ravel(), self.block)[::self.block]
        order = np.argsort(ends, kind="stable")
        self.rows, self.ends = rows[order], ends[order]
        place = np.empty(len(order), dtype=np.int64)
        place[order] = np.arange(len(order))
        self.owners = np.unique(np.stack([place[which.ravel()], items]), axis=1)  # (pattern, item)
        self.first_owner = np.searchsorted(self.owners[0], np.arange(len(rows) + 1))
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, dtype=np.int64)
        for skip in range(self.length - self.block, -1, -1):
            stop = self.length - skip
            blocks = wb.window_hashes(np.ascontiguousarray(rows[:, stop - self.block:stop]).ravel(), self.block)[::self.block]
            self.shift[blocks >> np.uint64(64 - TABLE_BITS)] = skip

    def find(self, words: wb.Words) -> tuple[np.ndarray, np.ndarray]:
        """First words and pattern numbers of all occurrences inside single texts."""
        hashes, length, block = words.hashes, self.length, self.block
        nothing = np.zeros(0, dtype=np.int64)
        if len(hashes) < length:
            return nothing, nothing
        blocks = wb.window_hashes(hashes, block)  # the block that ends at word i is blocks[i - block + 1]
        at = np.arange(length - 1, len(hashes), STRETCH)
        stop, hits = np.minimum(at + STRETCH, len(hashes)), []
        while len(at):
            skip = self.shift[blocks[at - block + 1] >> np.uint64(64 - TABLE_BITS)]
            hits.append(at[skip == 0])
            at = at + np.maximum(skip, 1)
            at, stop = at[at < stop], stop[at < stop]
        last = np.concatenate(hits)
        ends = blocks[last - block + 1]
        low, high = np.searchsorted(self.ends, ends, "left"), np.searchsorted(self.ends, ends, "right")
        last, low, count = np.repeat(last, high - low), np.repeat(low, high - low), high - low
        pattern = low + np.arange(len(low)) - np.repeat(np.cumsum(count) - count, count)
        first = last - length + 1
        text = np.searchsorted(words.bounds, last, "right") - 1
        same = first >= words.bounds[text]
        for k in range(length):
            same[same] = hashes[first[same] + k] == self.rows[pattern[same], k]
        return first[same], pattern[same]


def build_patterns(texts: list[str | None], window: int) -> list[Patterns]:
    """Patterns of some items: all windows, or the whole text of an item with fewer words."""
    by_length: dict[int, list] = {}
    row = 0
    for chunk in wb.chunks(pa.array(texts, pa.large_string())):
        words = wb.words(chunk, wb.LETTERS_AND_DIGITS, lower=True)
        for a, b in zip(words.bounds[:-1], words.bounds[1:]):
            length = min(window, int(b - a))
            if length:
                rows = np.lib.stride_tricks.sliding_window_view(words.hashes[a:b], length)
                by_length.setdefault(length, []).append((rows, np.full(len(rows), row)))
            row += 1
    return [Patterns(np.concatenate([r for r, _ in found]), np.concatenate([i for _, i in found])) for found in by_length.values()]


def _item_groups(items: DataFrame) -> Iterator[list]:
    """Items in groups of bounded size, read one after the other."""
    group, size = [], 0
    for row in items.toLocalIterator():
        group.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= GROUP_BYTES:
            yield group
            group, size = [], 0
    yield group


def _scan(items, window: int):
    """Add what one group of items hits to the columns ``hit_words`` (a bitmap) and ``items``."""
    def run(batches):
        ids = [i for i, _ in items.value]
        patterns = build_patterns([t for _, t in items.value], window)
        for batch in batches:
            counts, hits, found = [], [], []
            before, listed = batch.column("hit_words").to_pylist(), batch.column("items").to_pylist()
            for chunk in wb.chunks(batch.column("text")):
                words = wb.words(chunk, wb.LETTERS_AND_DIGITS, lower=True)
                change, pairs = np.zeros(len(words.hashes) + 1, dtype=np.int64), []
                for p in patterns:
                    first, pattern = p.find(words)
                    np.add.at(change, first, 1)
                    np.add.at(change, first + p.length, -1)
                    text = np.searchsorted(words.bounds, first, "right") - 1
                    for t, n in np.unique(np.stack([text, pattern]), axis=1).T:
                        pairs += [(t, i) for i in p.owners[1, p.first_owner[n]:p.first_owner[n + 1]]]
                covered, of_text = np.cumsum(change[:-1]) > 0, {}
                for t, i in pairs:
                    of_text.setdefault(int(t), set()).add(ids[i])
                for t, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    old, mine = before[chunk.first + t], covered[a:b]
                    if old is not None:
                        mine = mine | np.unpackbits(np.frombuffer(old, dtype=np.uint8), count=b - a).astype(bool)
                    counts.append((int(b - a), int(mine.sum())))
                    hits.append(np.packbits(mine).tobytes() if counts[-1][1] else None)
                    found.append(sorted({*(listed[chunk.first + t] or []), *(x for x in of_text.get(t, ()) if x is not None)}))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c not in ("n_words", "n_hit", "hit_words", "items")),
                 pa.array([n for n, _ in counts], pa.int64()), pa.array([n for _, n in counts], pa.int64()),
                 pa.array(hits, pa.binary()), pa.array(found, pa.list_(pa.string()))],
                [*(c for c in batch.schema.names if c not in ("n_words", "n_hit", "hit_words", "items")), "n_words", "n_hit", "hit_words", "items"])
    return run


def find_items(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``documents(doc_id, text)`` with the words that belong to passages of ``items(item_id, text)``.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
    lower-cased.  Added columns: ``n_words``; ``n_hit``, the words inside any
    occurrence of a pattern; ``hit_words``, their bitmap (null if none); and
    ``items``, the ids as strings, sorted, of the items with an occurring pattern.  Null and empty texts have no
    words.  Items with one id count as one; an item without an id hits but is not listed.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
        "hit_words": F.lit(None).cast("binary"), "items": F.lit(None).cast("array<string>")})
    for group in _item_groups(items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))):
        rows = rows.mapInArrow(_scan(spark.sparkContext.broadcast(group), window), rows.schema)
    return rows
