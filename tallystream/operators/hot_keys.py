"""Keys that hold a large share of the rows: finding them, and joining without one task per key.

At most ``share`` keys can each hold over one in ``share`` of the rows, however large the table is.  So what belongs to
these keys is small enough to send to every task, and only the other keys, none of which can fill a
task, are shuffled.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def frequent_keys(rows: DataFrame, keys: Sequence[str], share: int = SHARE) -> DataFrame:
    """The non-null ``keys`` with more than one in ``share`` of all rows; there are at most ``share``.

    Rows are counted per task before they are shuffled, so a frequent key costs one row per task.
    """
    total = rows.count()
    counts = rows.dropna(subset=list(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    return counts.where(F.col("__rows") * share > total).drop("__rows")


def join_unique(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], share: int = SHARE) -> DataFrame:
    """``rows`` with the columns of ``lookup``, which has one row for each of its ``keys``; a miss gives nulls.

    Rows of frequent keys stay where they are and meet a broadcast copy of their lookup rows.
    Rows with a null key are not shuffled either.  ``rows`` is read several times, so save it first if it is costly.
    """
    keys = list(keys)
    frequent = F.broadcast(frequent_keys(rows, keys, share).withColumn("__frequent", F.lit(True)))
    marked = rows.join(frequent, keys, "left")
    without_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    few = F.broadcast(lookup.join(frequent.drop("__frequent"), keys, "left_semi"))
    stay = marked.where(F.col("__frequent") | without_key).join(few, keys, "left")
    move = marked.where(F.col("__frequent").isNull() & ~without_key).join(lookup, keys, "left")
    return stay.unionByName(move).drop("__frequent")
