"""A wide-column table kept as cells: ``(row_key, family, qualifier, value BINARY)``.

Stored cells may carry several versions; the highest version is current.
Upserts come as rows of fields: one field is the row key and the chosen
fields become cells of a column family.  Every field is encoded to bytes
first (text as UTF-8, integers as 8-byte big-endian two's complement), since
cells share one binary type.  A write replaces the cell; counting is the job
of the hash-store folds, not of this table.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from tallystream.functions.codec import long_from_bytes, long_to_bytes, utf8_bytes

CELL_KEY = ("row_key", "family", "qualifier")


def current_cells(snapshot: DataFrame) -> DataFrame:
    """The value of the highest version of each cell."""
    return (snapshot.groupBy(*CELL_KEY)
            .agg(F.max(F.struct("version", "value")).getField("value").alias("value")))


def _encode(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, StringType):
        return utf8_bytes(name)
    if isinstance(dtype, IntegralType):
        return long_to_bytes(name)
    return F.col(name).cast("binary")


def rows_to_cells(writes: DataFrame, row_key_field: str, family: str,
                  column_fields: Sequence[str], order_col: str) -> DataFrame:
    """Unpivot writes into cells ``(row_key, family, qualifier, value, order)``.

    Rows with a null row key are not written; a null field writes no cell.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), _encode(writes, c).alias("value"))
                      for c in column_fields])
    return (writes.filter(F.col(row_key_field).isNotNull())
            .select(F.col(row_key_field).alias("row_key"), F.col(order_col).alias("__order"),
                    F.inline(cells))
            .filter(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value", "__order"))


def upsert(snapshot: DataFrame, writes: DataFrame, row_key_field: str = "word", family: str = "cf",
           column_fields: Sequence[str] = ("word", "count"), order_col: str = "seq") -> DataFrame:
    """The table after the writes: the latest write per cell wins, other cells keep their value.

    Writes are reduced to one value per cell (highest ``order_col``) before
    meeting the table, so a hot row key costs one row per task.
    """
    written = (rows_to_cells(writes, row_key_field, family, column_fields, order_col)
               .groupBy(*CELL_KEY)
               .agg(F.max(F.struct("__order", "value")).getField("value").alias("__new")))
    cur = current_cells(snapshot)
    j = cur.join(written, list(CELL_KEY), "full_outer")
    return j.select(*CELL_KEY, F.coalesce("__new", "value").alias("value"))


def quarantined_writes(writes: DataFrame, row_key_field: str = "word") -> DataFrame:
    """Writes that cannot be applied: a null row key."""
    return writes.filter(F.col(row_key_field).isNull())


def decoded_cells(cells: DataFrame) -> DataFrame:
    """Each cell's value read as text and as an 8-byte long (null for other lengths)."""
    from tallystream.functions.text import decode_utf8
    return cells.select("*", decode_utf8("value").alias("as_text"),
                        long_from_bytes("value").alias("as_long"),
                        F.octet_length("value").cast("int").alias("byte_len"))


def cells_to_rows(cells: DataFrame, family: str = "cf", qualifiers: Sequence[str] = ("count",)) -> DataFrame:
    """Projected cells as rows ``(row_key, columnName, columnValue)``, values read as longs."""
    return (cells.filter((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
            .select("row_key", F.col("qualifier").alias("columnName"),
                    long_from_bytes("value").alias("columnValue")))


def lookup_cells(requests: DataFrame, key_col: str, cells: DataFrame, family: str = "cf",
                 qualifiers: Sequence[str] = ("count",)) -> DataFrame:
    """For each request row, its projected cells decoded; a row key without them gives no row.

    A shuffle join on the row key; a hot key on the request side is split by
    AQE's skew handling, the cell side has one row per key and qualifier.
    """
    rows = cells_to_rows(cells, family, qualifiers).withColumnRenamed("row_key", key_col)
    return requests.join(rows, key_col, "inner")


def write_upsert(snapshot: DataFrame, writes: DataFrame, out_dir: str, version: int,
                 row_key_field: str = "word", **kwargs) -> dict[str, str]:
    """Write the upserted table as a new version, and the writes that cannot apply.

    ``<out_dir>/table/v=<version>`` holds the complete table; writes with a
    null row key go to ``<out_dir>/quarantine/v=<version>``.
    """
    paths = {"table": f"{out_dir}/table/v={version}", "quarantine": f"{out_dir}/quarantine/v={version}"}
    upsert(snapshot, writes, row_key_field=row_key_field, **kwargs).write.parquet(paths["table"])
    quarantined_writes(writes, row_key_field).write.parquet(paths["quarantine"])
    return paths
