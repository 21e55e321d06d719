"""Joins and lookups: per-batch joins, state lookups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.text import split_words
from tallystream.operators.ordered import running_aggregate


def per_batch_join(left: DataFrame, right: DataFrame, batch_col: str,
                   left_keys: Sequence[str], right_keys: Sequence[str],
                   out_names: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join that matches rows of the same batch only.

    The right keys are renamed to the left ones; output is the batch column,
    the keys, then the other fields of each input in order.  ``out_names``
    renames the result by position.
    """
    if len(left_keys) != len(right_keys):
        raise ValueError("left and right keys differ in number")
    renamed = right
    for lk, rk in zip(left_keys, right_keys):
        if lk != rk:
            renamed = renamed.withColumnRenamed(rk, f"__r_{lk}")
    r_cols = [f"__r_{lk}" if lk != rk else rk for lk, rk in zip(left_keys, right_keys)]
    l_other = [c for c in left.columns if c not in (batch_col, *left_keys)]
    r_other = [c for c in renamed.columns if c not in (batch_col, *r_cols)]
    l = left.select(batch_col, *left_keys, *[F.col(c).alias(f"__l_{c}") for c in l_other])
    r = renamed.select(F.col(batch_col), *[F.col(rc).alias(lk) for rc, lk in zip(r_cols, left_keys)],
                       *[F.col(c).alias(f"__rr_{c}") for c in r_other])
    joined = l.join(r, [batch_col, *left_keys], "inner")
    cols = [batch_col, *left_keys, *[f"__l_{c}" for c in l_other], *[f"__rr_{c}" for c in r_other]]
    out = joined.select(*cols)
    default = [batch_col, *left_keys, *l_other, *[c if c not in l_other else f"{c}_right" for c in r_other]]
    return out.toDF(*(out_names or default))


def request_words(requests: DataFrame, id_col: str, args_col: str) -> DataFrame:
    """One row per word occurrence of each request: id, position, word."""
    return requests.select(id_col, F.posexplode(split_words(args_col)).alias("position", "word"))


def lookup_values(words: DataFrame, state: DataFrame, key_col: str = "field",
                  value_col: str = "value") -> DataFrame:
    """Append the stored value for each word (null on a miss): a left join on the key."""
    s = state.select(F.col(key_col).alias("word"), F.col(value_col).alias("value"))
    return words.join(s, "word", "left")


def lookup_sums(requests: DataFrame, totals: DataFrame, id_col: str = "request_id",
                args_col: str = "args", key_col: str = "word", value_col: str = "count",
                out_col: str = "sum") -> DataFrame:
    """Sum the stored totals of every word of every request.

    Repeated words count each time, misses add 0, and a request with no words
    or no hits answers 0.  Words of a request are first counted per
    (request, word) so a repeated word is looked up once.

    The totals are semi-joined with the requested words first, so totals nobody asks
    for are not shuffled further.  The planner broadcasts the words where they are few.
    """
    occ = (requests.select(id_col, F.explode(split_words(args_col)).alias("word"))
           .groupBy(id_col, "word").agg(F.count(F.lit(1)).alias("__n")))
    t = totals.select(F.col(key_col).alias("word"), F.col(value_col).cast("bigint").alias("__v"))
    t = t.join(occ.select("word").distinct(), "word", "left_semi")
    hits = (occ.join(t, "word", "inner")
            .groupBy(id_col).agg(F.sum(F.col("__n") * F.col("__v")).alias("__s")))
    return (requests.select(id_col).join(hits, id_col, "left")
            .select(id_col, F.coalesce(F.col("__s"), F.lit(0)).cast("bigint").alias(out_col)))


def lookup_sums_as_of(requests: DataFrame, deltas: DataFrame, id_col: str = "request_id",
                      args_col: str = "args", time_col: str = "requested_at") -> DataFrame:
    """Answer each request with the totals of its words as they stood when it came in.

    ``deltas(word, count, committed_at)`` says what was added to each word's total, and when.  A
    request sees what was committed at or before its own time.  Changes and requests
    of a word are put in order of time, and a running sum over the changes gives each request its total.
    The order is cut into ranges of time, so a word that changes or is asked for very often is spread over many tasks.
    Returns ``id_col`` and ``sum``, which is 0 for a request without words or hits.
    """
    asked = (requests.select(id_col, F.unix_micros(time_col).alias("at"), F.explode(split_words(args_col)).alias("word"))
             .groupBy(id_col, "at", "word").agg(F.count(F.lit(1)).alias("times")))
    changes = (deltas.join(asked.select("word").distinct(), "word", "left_semi")
               .groupBy("word", F.unix_micros("committed_at").alias("at")).agg(F.sum("count").alias("change")))
    # Changes sort before requests of the same time.
    both = (changes.withColumn("is_request", F.lit(0))
            .unionByName(asked.withColumns({"is_request": F.lit(1), "change": F.lit(0).cast("bigint")}), allowMissingColumns=True))
    totals = running_aggregate(both, ["word"], ["at", "is_request"], "at", how="sum", value_col="change", out_col="total")
    sums = (totals.where("is_request = 1").groupBy(id_col).agg(F.sum(F.col("times") * F.col("total")).alias("sum")))
    return requests.select(id_col).join(sums, id_col, "left").select(id_col, F.coalesce("sum", F.lit(0)).cast("bigint").alias("sum"))
