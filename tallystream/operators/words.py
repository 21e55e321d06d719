"""Word splitting and counting over tables of text.

Counting is a two-phase aggregate: each task counts its own words first
(partial aggregation), so a hot word such as ``the`` shuffles one row per
task, not one row per occurrence.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.text import split_words
from tallystream.operators.ordered import running_aggregate


def word_occurrences(df: DataFrame, text_col: str, keep: Sequence[str] = (),
                     position: bool = False) -> DataFrame:
    """One row per word of ``text_col``: the kept columns, optionally position, and word."""
    if position:
        return df.select(*keep, F.posexplode(split_words(text_col)).alias("position", "word"))
    return df.select(*keep, F.explode(split_words(text_col)).alias("word"))


def count_words(df: DataFrame, text_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences of each word (per ``by`` group): columns ``*by, word, count``."""
    return (word_occurrences(df, text_col, keep=by)
            .groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count")))


def latest_attempts(batches: DataFrame, batch_col: str = "txid",
                    attempt_col: str = "attempt") -> DataFrame:
    """Rows of the highest attempt of each batch: a replayed batch counts once.

    The per-batch maximum reads two narrow columns and is partially aggregated;
    the semi join keeps the batch rows of that attempt.
    """
    last = batches.groupBy(batch_col).agg(F.max(attempt_col).alias(attempt_col))
    return batches.join(last, [batch_col, attempt_col], "left_semi")


def commit_times(batches: DataFrame, batch_col: str = "txid", time_col: str = "emitted_at") -> DataFrame:
    """``(batch, committed_at)``: when each batch is complete, and all batches before it as well.

    Batches commit whole and in order: at the time of their last row, but never before an earlier batch.
    """
    ends = batches.groupBy(batch_col).agg(F.max(F.unix_micros(time_col)).alias("last")).withColumn("all", F.lit(0))
    running = running_aggregate(ends, ["all"], [batch_col], batch_col, how="max", value_col="last", out_col="committed")
    return running.select(batch_col, F.timestamp_micros("committed").alias("committed_at"))


def top_k(totals: DataFrame, k: int, count_col: str = "count", key_col: str = "word") -> DataFrame:
    """The ``k`` largest totals ranked by count descending, ties by key ascending.

    ``orderBy().limit()`` plans as a per-task top-k followed by one merge of at
    most ``k`` rows per task, so nothing but the winners moves.
    """
    top = totals.orderBy(F.col(count_col).desc(), F.col(key_col).asc()).limit(k)
    from pyspark.sql import Window
    w = Window.orderBy(F.col(count_col).desc(), F.col(key_col).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), key_col, count_col)
