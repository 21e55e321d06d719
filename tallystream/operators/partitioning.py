"""How rows are spread over tasks before the next operator.

Each function is a thin, explicit call on Spark's own shuffle; most jobs
never need one because aggregates and joins place their own exchanges.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

TASK_TEXT_BYTES = 4 << 20
ROW_BYTES = 16  # of a row beside its text


def shuffle(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin)."""
    return df.repartition(n)


def by_key(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Equal keys reach the same partition (hash of the keys modulo ``n``)."""
    return df.repartition(n, *keys)


def tasks_for_text(df: DataFrame, text_col: str) -> int:
    """How many tasks leave each about ``TASK_TEXT_BYTES`` of a column's text, at least one for each core.

    Reads the column once.
    """
    size = df.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES)).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-size // TASK_TEXT_BYTES))


def partial_key(df: DataFrame, n: int, keys: Sequence[str], choices: int = 2) -> DataFrame:
    """Each key may go to one of ``choices`` partitions, so a hot key is shared.

    The choice is a hash of the key and the row's content, which is stable
    across reruns.  Aggregates after this step need a final merge per key
    (see ``operators.aggregate.salted_count``).
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(choices))
    return df.repartition(n, *keys, salt)


def to_all(df: DataFrame, n: int, target_col: str = "target") -> DataFrame:
    """A copy of every row for each of ``n`` targets, tagged with the target.

    To feed a join, prefer ``pyspark.sql.functions.broadcast`` on a side of
    checked size; this form is for operators that must see all rows in each
    of ``n`` logical partitions.
    """
    copies = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(target_col))
    return copies.repartitionById(n, F.col(target_col).cast("int"))


def single(df: DataFrame) -> DataFrame:
    """All rows in one partition: for small results only (a report, a final merge)."""
    return df.repartition(1)


def batch_global(df: DataFrame, n: int, batch_col: str = "batch_id") -> DataFrame:
    """A batch stays together; different batches may go to different partitions."""
    return df.repartition(n, batch_col)


def direct(df: DataFrame, n: int, target: Column) -> DataFrame:
    """Each row goes to the partition a user expression names (0..n-1).

    An expression returning an array sends a copy of the row to each target.
    """
    if isinstance(df.select(target).schema.fields[0].dataType, ArrayType):
        df = df.select("*", F.explode(target).alias("__target"))
    else:
        df = df.select("*", target.alias("__target"))
    return df.repartitionById(n, F.pmod(F.col("__target"), F.lit(n)).cast("int")).drop("__target")
