"""Running numbers over an explicit order, safe for hot keys.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends every row of a key
to one task; with a key holding a third of the data that task holds a third
of the data.  Here the order is cut into ranges of a leading numeric column:

1. each (key, range) is aggregated (count, sum or max) — a small table;
2. a window over that small table gives, per (key, range), the aggregate of
   all earlier ranges of the key;
3. those rows and the data rows meet in one window over (key, range) after
   a union — the earlier-ranges row sorts first — which adds the running
   value inside the range to it.  The data is shuffled once.

A hot key is spread over as many tasks as it has ranges.  The result does not
depend on how the ranges are cut, only the balance does.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_AGGS = ("count", "sum", "max")


def _range_width(df: DataFrame, range_col: str, n_ranges: int) -> tuple[int, int] | None:
    row = df.agg(F.min(range_col).alias("lo"), F.max(range_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo, hi = int(row["lo"]), int(row["hi"])
    span = hi - lo + 1
    width = max(1, -(-span // n_ranges))
    return lo, width


def _default_ranges(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(8, parts * 4)


def running_aggregate(df: DataFrame, keys: Sequence[str], order: Sequence[str], range_col: str,
                      how: str = "count", value_col: str | None = None, out_col: str = "running",
                      inclusive: bool = True, n_ranges: int | None = None,
                      range_width: int | None = None) -> DataFrame:
    """Add ``out_col``: the running count, sum or max of each key along ``order``.

    ``order`` must start with ``range_col`` (an integral column), so ranges of
    that column follow the order.  ``inclusive`` counts the row itself; when
    false the value covers strictly earlier rows (null if there are none, for
    max; 0 for count and sum).

    Ranges are ``n_ranges`` equal slices of the column's overall span, or,
    with ``range_width``, fixed slices ``floor(value / range_width)``.  Fixed
    slices suit columns that are dense within each key but start anywhere,
    such as topic offsets: every range then holds at most ``range_width``
    rows of a key, however the keys' spans lie.
    """
    if how not in _AGGS:
        raise ValueError(f"how must be one of {_AGGS}")
    if not order or order[0] != range_col:
        raise ValueError("order must start with range_col")
    if how != "count" and value_col is None:
        raise ValueError("value_col is needed for sum and max")
    keys = list(keys)
    if range_width is not None:
        lo, width = 0, int(range_width)
    else:
        bounds = _range_width(df, range_col, n_ranges or _default_ranges(df))
        if bounds is None:
            kind = "bigint" if how != "max" else df.schema[value_col].dataType.simpleString()
            return df.withColumn(out_col, F.lit(None).cast(kind))
        lo, width = bounds
    rng = F.floor((F.col(range_col) - F.lit(lo)) / F.lit(width)).cast("bigint")
    data = df.withColumn("__rng", rng)

    if how == "count":
        part = F.count(F.lit(1))
    elif how == "sum":
        part = F.sum(value_col)
    else:
        part = F.max(value_col)
    per_range = data.groupBy(*keys, "__rng").agg(part.alias("__part"))
    before = Window.partitionBy(*keys).orderBy("__rng").rowsBetween(Window.unboundedPreceding, -1)
    if how == "max":
        prefix = F.max("__part").over(before)
    else:
        prefix = F.sum("__part").over(before)
    offsets = per_range.select(*keys, "__rng", prefix.alias("__prefix"))

    # Offset rows and data rows meet in one window over (key, range): the
    # offset row sorts first (kind 0), so every data row sees it without a join
    # and the data is shuffled once.
    offsets = offsets.withColumn("__kind", F.lit(0))
    rows = data.withColumn("__kind", F.lit(1))
    both = rows.unionByName(offsets, allowMissingColumns=True)
    inside = Window.partitionBy(*keys, "__rng").orderBy("__kind", *order)
    upto = 0 if inclusive else -1
    frame = inside.rowsBetween(Window.unboundedPreceding, upto)
    prefix = F.first("__prefix", ignorenulls=True).over(
        inside.rowsBetween(Window.unboundedPreceding, 0))
    if how == "count":
        local = F.row_number().over(inside) - 1 - (0 if inclusive else 1)
    elif how == "sum":
        local = F.coalesce(F.sum(value_col).over(frame), F.lit(0))
    else:
        local = F.max(value_col).over(frame)
    out = both.select("*", prefix.alias("__p"), local.alias("__local")).filter(F.col("__kind") == 1)
    if how == "max":
        value = F.greatest(F.col("__p"), F.col("__local"))
    else:
        value = (F.coalesce(F.col("__p"), F.lit(0)) + F.col("__local")).cast("bigint")
    return out.select(*df.columns, value.alias(out_col))


def dense_index(df: DataFrame, order_col: str, out_col: str = "index") -> DataFrame:
    """0-based position of each row in ``order_col`` order, computed without one big task."""
    with_key = df.withColumn("__all", F.lit(0))
    ranked = running_aggregate(with_key, keys=["__all"], order=[order_col], range_col=order_col,
                               how="count", out_col=out_col)
    return ranked.withColumn(out_col, F.col(out_col) - 1).drop("__all")
