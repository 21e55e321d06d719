"""Grouped, per-batch, per-partition and chained aggregates, and skew-tolerant grouping."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows() -> Column:
    """Count of rows as BIGINT; 0 for no rows."""
    return F.count(F.lit(1))


def sum_or_zero(col) -> Column:
    """Sum that gives 0, never null, when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0))


def batch_aggregate(df: DataFrame, batch_col: str, aggs: Sequence[Column]) -> DataFrame:
    """One result row per batch across all partitions (partial aggregates combine first)."""
    return df.groupBy(batch_col).agg(*aggs)


def chained(df: DataFrame, by: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Several aggregates in one pass, one row per group."""
    return df.groupBy(*by).agg(*aggs)


def partition_aggregate(df: DataFrame, partitions: DataFrame, part_cols: Sequence[str],
                        aggs: Sequence[Column], zeros: dict) -> DataFrame:
    """One row per listed partition; a partition without rows gets the zero of each aggregate.

    ``partitions`` lists every partition that exists (also empty ones); the
    aggregates are joined to it and nulls replaced by ``zeros``.
    """
    agg = df.groupBy(*part_cols).agg(*aggs)
    j = partitions.select(*part_cols).distinct().join(agg, list(part_cols), "left")
    return j.fillna(zeros)


def salted_count(df: DataFrame, keys: Sequence[str], salts: int = 2, out_col: str = "count") -> DataFrame:
    """Count per key with each key split over ``salts`` groups, then merged.

    Partial key grouping: a hot key is shared by several tasks in the first
    step, and the second step only merges ``salts`` rows per key.
    """
    salt = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.monotonically_increasing_id()), F.lit(salts))
    first = df.groupBy(*keys, salt.alias("__salt")).agg(F.count(F.lit(1)).alias("__n"))
    return first.groupBy(*keys).agg(F.sum("__n").alias(out_col))
