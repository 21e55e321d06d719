"""Row operators: functions that append fields, filters, maps, projections,
provenance tags, named outputs, merges and a sampled debug tap."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def each(df: DataFrame, in_fields: Sequence[str], fn: Callable[..., Column],
         out_fields: Sequence[str]) -> DataFrame:
    """Append the rows a function emits to a copy of the input row.

    ``fn`` sees the selected fields as columns and returns an array of
    structs (or an array of scalars for one output field); each element
    becomes one output row holding every input field plus ``out_fields``.  An
    empty array drops the input row.
    """
    produced = fn(*[F.col(c) for c in in_fields])
    if len(out_fields) == 1:
        return df.select("*", F.explode(produced).alias(out_fields[0]))
    return df.select("*", F.inline(produced)).toDF(*df.columns, *out_fields)


def keep_where(df: DataFrame, fields: Sequence[str], predicate: Callable[..., Column]) -> DataFrame:
    """Keep whole rows for which ``predicate`` holds over ``fields`` in the order given."""
    return df.filter(predicate(*[F.col(c) for c in fields]))


def drop_nulls(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any selected field (NaN is a value, not a null)."""
    cond = F.lit(True)
    for c in fields:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def map_rows(df: DataFrame, exprs: Sequence[Column]) -> DataFrame:
    """One output row per input row, replacing it."""
    return df.select(*exprs)


def flat_map(df: DataFrame, fn: Callable[[DataFrame], Column], out_field: str) -> DataFrame:
    """Replace each row with the elements of the array ``fn`` builds from it."""
    return df.select(F.explode(fn(df)).alias(out_field))


def project(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Keep only the named fields, in that order; nothing is de-duplicated."""
    return df.select(*fields)


def tag_provenance(df: DataFrame, component: str, stream: str,
                   id_parts: Sequence[str], sep: str = "/") -> DataFrame:
    """Tag rows with their source component, stream and a message id from source keys.

    The id is built from columns that identify the record at its source (for
    a topic, topic/partition/offset), so it is the same on every run; task
    numbers are not used because they change with the cluster.
    """
    mid = F.concat_ws(sep, *[F.col(c).cast("string") for c in id_parts])
    return df.select("*", F.lit(component).alias("component"), F.lit(stream).alias("stream"),
                     mid.alias("message_id"))


def route(df: DataFrame, rules: Sequence[tuple[str, Column]], default: str,
          out_col: str = "route") -> DataFrame:
    """Give every row exactly one named output: the first rule that holds, else ``default``."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(out_col, expr)


def write_routes(df: DataFrame, out_dir: str, route_col: str = "route") -> str:
    """Write each named output to its own folder (``<out_dir>/<route_col>=<name>``) in one pass."""
    df.write.mode("errorifexists").partitionBy(route_col).parquet(out_dir)
    return out_dir


def merge(first: DataFrame, *others: DataFrame) -> DataFrame:
    """All rows of all inputs, duplicates kept, fields named as in the first input.

    Inputs are matched by position, not by name.
    """
    out = first
    for o in others:
        out = out.union(o.toDF(*first.columns))
    return out


def hash_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str]) -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a seeded hash of its key.

    Unlike ``sample``, the choice does not depend on partitioning, so a rerun
    keeps the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = (F.pmod(h, F.lit(1 << 52)).cast("double") / float(1 << 52))
    return df.filter(u < F.lit(fraction))


def tap_lines(df: DataFrame, key_col: str, value_col: str, sep: str = " -> ") -> DataFrame:
    """Debug lines ``key -> value``, as a console sink prints them."""
    return df.select(F.concat(F.col(key_col), F.lit(sep), F.col(value_col).cast("string")).alias("line"))
