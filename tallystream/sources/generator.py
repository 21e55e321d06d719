"""Sentence sources: seeded random draws from a phrase pool, and batched replay of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.ordered import dense_index


def indexed_pool(pool: DataFrame, id_col: str = "phrase_id") -> DataFrame:
    """The pool with a dense 0-based ``index`` in ``id_col`` order."""
    return dense_index(pool, id_col, out_col="index")


def random_sentences(spark: SparkSession, pool: DataFrame, n: int, seed: int,
                     id_col: str = "phrase_id", text_col: str = "phrase") -> DataFrame:
    """``n`` rows ``(seq, phrase_id, sentence)``, each phrase drawn uniformly and independently.

    The draw for row ``seq`` is a seeded 64-bit hash of ``seq`` reduced modulo
    the pool size, so the same ``n`` and ``seed`` give the same rows whatever
    the partitioning, and rows are generated in parallel by ``spark.range``.
    The pool is joined by index; it is broadcast when its size allows.
    """
    pool_ix = indexed_pool(pool, id_col).select("index", id_col, text_col)
    size = pool_ix.count()
    if size == 0:
        raise ValueError("the phrase pool is empty")
    draws = spark.range(n).select(F.col("id").alias("seq"),
                                  F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(size)).alias("index"))
    j = draws.join(pool_ix, "index")
    return j.select("seq", F.col(id_col).alias("phrase_id"), F.col(text_col).alias("sentence"))


def batched_replay(pool: DataFrame, batch_size: int, cycles: int, id_col: str = "phrase_id",
                   text_col: str = "phrase") -> DataFrame:
    """Rows of a table in ``id_col`` order, ``cycles`` times over, cut into numbered batches.

    ``seq = c * P + i`` and ``batch_id = c * ceil(P / N) + floor(i / N)``: each
    cycle ends with a short batch when N does not divide P, so batches never
    span cycles.  Cycles are generated per row (no cross join).
    """
    if batch_size < 1 or cycles < 0:
        raise ValueError("batch_size must be >= 1 and cycles >= 0")
    ix = indexed_pool(pool, id_col)
    p = ix.count()
    per_cycle = -(-p // batch_size)
    rows = ix.select("index", id_col, text_col,
                     F.explode(F.sequence(F.lit(0), F.lit(cycles - 1))).alias("__c")) if cycles > 0 else ix.limit(0).withColumn("__c", F.lit(0))
    return rows.select(
        (F.col("__c") * F.lit(p) + F.col("index")).cast("bigint").alias("seq"),
        (F.col("__c") * F.lit(per_cycle) + F.floor(F.col("index") / F.lit(batch_size))).cast("bigint").alias("batch_id"),
        F.col(id_col).cast("bigint").alias("phrase_id"),
        F.col(text_col).alias("phrase"))


def random_sentence_stream(spark: SparkSession, pool: DataFrame, rows_per_batch: int, seed: int,
                           partitions: int | None = None, id_col: str = "phrase_id",
                           text_col: str = "phrase") -> DataFrame:
    """An endless stream of ``(seq, phrase_id, sentence)`` drawn like :func:`random_sentences`.

    Built on the ``rate-micro-batch`` source, whose ``value`` numbers rows
    densely from 0, so row ``seq`` of the stream equals row ``seq`` of the
    table form with the same seed.  The pool is a static side joined by
    index, broadcast after its size is checked.
    """
    pool_ix = indexed_pool(pool, id_col).select("index", id_col, text_col)
    size = pool_ix.count()
    if size == 0:
        raise ValueError("the phrase pool is empty")
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", rows_per_batch)
    if partitions:
        reader = reader.option("numPartitions", partitions)
    draws = reader.load().select(
        F.col("value").alias("seq"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("value")), F.lit(size)).alias("index"))
    j = draws.join(pool_ix, "index")
    return j.select("seq", F.col(id_col).alias("phrase_id"), F.col(text_col).alias("sentence"))
