"""Row-operator jobs: maps, flat maps and the sentence sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.text import split_words, upper_text
from tallystream.operators.rows import flat_map, map_rows
from tallystream.sources.generator import batched_replay as _batched_replay
from tallystream.sources.generator import random_sentences
from tallystream.sources.tables import read_table

_WORDS = ("CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
          "ELSE string_split(rtrim({t}, ' '), ' ') END")


def uppercase_map(spark: SparkSession, base: str) -> DataFrame:
    """Each request's argument text in upper case, replacing the row."""
    r = read_table(spark, base, "lookup_requests")
    return map_rows(r, [F.col("request_id"), upper_text("args").alias("args_upper")])


# No reference SQL: DuckDB upper-cases one code point at a time (it keeps the "fi"
# ligature), while the job applies full case mapping.


def word_flat_map(spark: SparkSession, base: str) -> DataFrame:
    """Each request replaced by the words of its arguments, one row per word."""
    r = read_table(spark, base, "lookup_requests")
    return flat_map(r, lambda d: split_words(d["args"]), "word")


WORD_FLAT_MAP_SQL = f"SELECT unnest({_WORDS.format(t='args')}) AS word FROM lookup_requests"


def sentence_generator(spark: SparkSession, base: str, seed: int = 42, n: int | None = None) -> DataFrame:
    """Seeded uniform draws from the phrase pool.

    By default as many sentences are drawn as the batched sentence stream
    carries, so the generated load follows the size of the data.
    """
    pool = read_table(spark, base, "phrase_pool")
    if n is None:
        n = read_table(spark, base, "sentence_batches").count()
    return random_sentences(spark, pool, n, seed)


def batched_replay(spark: SparkSession, base: str, batch_size: int = 3, cycles: int = 2) -> DataFrame:
    """The phrase pool replayed as a cycling stream of small numbered batches."""
    return _batched_replay(read_table(spark, base, "phrase_pool"), batch_size, cycles)


BATCHED_REPLAY_SQL = """
WITH p AS (SELECT phrase_id, phrase, row_number() OVER (ORDER BY phrase_id) - 1 AS i FROM phrase_pool),
     n AS (SELECT count(*) AS cnt FROM phrase_pool)
SELECT (c.c * n.cnt + p.i)::BIGINT AS seq,
       (c.c * ((n.cnt + 2) // 3) + p.i // 3)::BIGINT AS batch_id,
       p.phrase_id::BIGINT AS phrase_id, p.phrase
FROM p, n, (SELECT unnest([0, 1]) AS c) c
"""
