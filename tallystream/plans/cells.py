"""Jobs over the wide-column table: upserts, read-back and cell decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.rows import drop_nulls, route
from tallystream.session import scratch_path
from tallystream.sources.tables import read_table
from tallystream.state import wide_column as wc
from tallystream.state.versions import written


def wide_column_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The table after upserting every (word, count) write as cells cf:word and cf:count.

    Writes the new version of the table, and the writes without a word to a quarantine beside it.
    """
    tables = read_table(spark, base, "cell_snapshot"), read_table(spark, base, "cell_writes")
    return spark.read.parquet(wc.write_upsert(*tables, scratch_path(spark, "upsert"), version=1)["table"])


def wide_column_readback(spark: SparkSession, base: str) -> DataFrame:
    """Each write's count cell read back after the upsert, decoded to a number.  Only count cells of written words are touched."""
    cell_writes = read_table(spark, base, "cell_writes").where("word is not null")
    stored = read_table(spark, base, "cell_snapshot").where("family = 'cf' and qualifier = 'count'")
    table = wc.upsert(stored.join(cell_writes.select(F.col("word").alias("row_key")), "row_key", "left_semi"), cell_writes)
    writes = cell_writes.select("seq", "word").distinct()
    out = wc.lookup_cells(writes.withColumnRenamed("word", "row_key"), "row_key", table)
    return out.select("seq", F.col("row_key").alias("word"), "columnName", "columnValue")


def cells_to_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current cf:count cells of the stored table as named numeric columns per row key."""
    return wc.cells_to_rows(wc.current_cells(read_table(spark, base, "cell_snapshot")))


CELLS_TO_ROWS_SQL = """
SELECT row_key, 'count' AS columnName,
       CASE WHEN octet_length(v) = 8 THEN
         CAST(('0x' || hex(v))::UBIGINT::BIGINT AS BIGINT) END AS columnValue
FROM (SELECT row_key, arg_max(value, version) AS v FROM cell_snapshot
      WHERE family = 'cf' AND qualifier = 'count' GROUP BY row_key, family, qualifier)
"""


def cell_value_decode(spark: SparkSession, base: str) -> DataFrame:
    """Every stored cell value read as text and as a long, with its byte length."""
    snap = read_table(spark, base, "cell_snapshot")
    return wc.decoded_cells(snap).select("row_key", "family", "qualifier", "version",
                                         "as_text", "as_long", "byte_len")


def batch_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per batch: rows written and the sum of their counts (0 when all are null)."""
    w = read_table(spark, base, "cell_writes")
    return w.groupBy("txid").agg(F.count(F.lit(1)).alias("rows"),
                                 F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"))


BATCH_TOTALS_SQL = """
SELECT txid, count(*)::BIGINT AS rows, coalesce(sum(count), 0)::BIGINT AS total
FROM cell_writes GROUP BY txid
"""


def null_field_filter(spark: SparkSession, base: str) -> DataFrame:
    """Writes with both word and count present, repeats kept."""
    return drop_nulls(read_table(spark, base, "cell_writes"), ["word", "count"]).select(
        "txid", "seq", "word", "count", "written_at")


NULL_FIELD_FILTER_SQL = """
SELECT txid, seq, word, count, written_at FROM cell_writes WHERE word IS NOT NULL AND count IS NOT NULL
"""


def routed_writes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct writes, each with its named output: ``upsert`` or ``quarantine``."""
    w = read_table(spark, base, "cell_writes").distinct()
    ok = (F.col("word").isNotNull() & (F.trim(F.col("word")) != F.lit(""))
          & F.col("count").isNotNull() & (F.col("count") >= 0))
    return route(w, [("upsert", ok)], default="quarantine")


def named_output_routing(spark: SparkSession, base: str) -> DataFrame:
    """The route given to every distinct write, identified by seq; each route's writes go to their own output."""
    return written(routed_writes(spark, base), "routed-writes", partition_by=["route"]).select("seq", "route")


NAMED_OUTPUT_ROUTING_SQL = """
SELECT seq, CASE WHEN word IS NOT NULL AND trim(word, ' ') <> '' AND count IS NOT NULL AND count >= 0
                 THEN 'upsert' ELSE 'quarantine' END AS route
FROM (SELECT DISTINCT * FROM cell_writes)
"""

WIDE_COLUMN_UPSERT_SQL = """
WITH cur AS (SELECT row_key, family, qualifier, arg_max(value, version) AS value
             FROM cell_snapshot GROUP BY row_key, family, qualifier),
  cells AS (SELECT word AS row_key, 'cf' AS family, 'word' AS qualifier, encode(word) AS value, seq
            FROM cell_writes WHERE word IS NOT NULL
            UNION ALL
            SELECT word, 'cf', 'count', from_hex(lpad(to_hex(count::BIGINT), 16, '0')), seq
            FROM cell_writes WHERE word IS NOT NULL AND count IS NOT NULL),
  new AS (SELECT row_key, family, qualifier, arg_max(value, seq) AS value
          FROM cells GROUP BY row_key, family, qualifier)
SELECT coalesce(c.row_key, n.row_key) AS row_key, coalesce(c.family, n.family) AS family,
       coalesce(c.qualifier, n.qualifier) AS qualifier, coalesce(n.value, c.value) AS value
FROM cur c FULL OUTER JOIN new n
  ON c.row_key = n.row_key AND c.family = n.family AND c.qualifier = n.qualifier
"""

WIDE_COLUMN_READBACK_SQL = f"""
WITH t AS ({WIDE_COLUMN_UPSERT_SQL})
SELECT w.seq, w.word, 'count' AS columnName,
       CASE WHEN octet_length(t.value) = 8 THEN ('0x' || hex(t.value))::UBIGINT::BIGINT END AS columnValue
FROM (SELECT DISTINCT seq, word FROM cell_writes WHERE word IS NOT NULL) w
JOIN t ON t.row_key = w.word AND t.family = 'cf' AND t.qualifier = 'count'
"""
