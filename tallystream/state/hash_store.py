"""Folding batches of word counts into a keyed counter store, exactly once.

A store row is ``(store, field, value, prev, txid)``: a counter, the value it
had before the last batch applied to it, and that batch's id.  Batches are
applied one attempt at a time in order of (txid, attempt).  Three update
rules exist:

* non-transactional: every attempt adds its delta, so a replay counts twice;
* transactional: an attempt whose txid equals the stored txid is skipped, so
  an identical replay counts once;
* opaque: an attempt whose txid equals the stored txid recomputes the value
  from ``prev``, so a replay that differs from the first attempt still ends
  with the last attempt's counts.

Rather than looping over batches, each rule is solved per key in closed form
from a handful of per-key aggregates (sums, first and last batch).  A whole
history of batches, or any slice of it that follows the saved state, folds in
one distributed job: ``fold(fold(s, A), B) == fold(s, A + B)`` when every
batch of ``A`` precedes every batch of ``B``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.operators.ordered import running_aggregate
from tallystream.operators.partitioning import by_key, tasks_for_text
from tallystream.operators.words import word_occurrences
from tallystream.state.delta_table import DeltaTable

VERSION_SCHEMA = "field STRING, version BIGINT, value BIGINT, txid BIGINT"
STATE_COLUMNS = ("store", "field", "value", "prev", "txid")


def attempt_deltas(batches: DataFrame, text_col: str = "sentence", last_attempts: DataFrame | None = None) -> DataFrame:
    """Per (txid, attempt, word): the word's occurrences in that attempt.

    With ``last_attempts`` (:func:`batch_attempts`), ``is_last`` tells whether the attempt is its batch's last.

    Few words repeat within an attempt, so counting before the shuffle would hold nearly every word of a
    file in memory.  Words are dealt to as many tasks as the text asks for instead, by word and txid, which also serves later groups by both.
    """
    by, rows = ["txid", "attempt"], batches
    if last_attempts is not None:
        by, rows = [*by, "is_last"], batches.join(last_attempts, "txid").withColumn("is_last", F.col("attempt") == F.col("last_attempt"))
    words = by_key(word_occurrences(rows, text_col, keep=by), tasks_for_text(batches, text_col), ["word", "txid"])
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("delta"))


def batch_attempts(batches: DataFrame) -> DataFrame:
    """Per txid: its last attempt number (attempts without any words count too)."""
    return batches.groupBy("txid").agg(F.max("attempt").alias("last_attempt"))


def _split_store(state: DataFrame, store: str):
    cur = state.filter(F.col("store") == store)
    rest = state.filter(~(F.col("store") == store) | F.col("store").isNull())
    return cur, rest


def _output(folded: DataFrame, rest: DataFrame, cols) -> DataFrame:
    return folded.select(*cols).unionByName(rest.select(*cols))


def fold_nontransactional(state: DataFrame, deltas: DataFrame, store: str = "wc") -> DataFrame:
    """Every attempt adds: ``value += delta``; new fields start at 0."""
    cur, rest = _split_store(state, store)
    per_word = deltas.groupBy("word").agg(F.sum("delta").alias("__d"))
    s = cur.select(F.col("field").alias("word"), F.col("value").alias("__v0"))
    j = s.join(per_word, "word", "full_outer")
    folded = j.select(F.lit(store).alias("store"), F.col("word").alias("field"),
                      (F.coalesce("__v0", F.lit(0)) + F.coalesce("__d", F.lit(0))).cast("bigint").alias("value"))
    return _output(folded, rest, ["store", "field", "value"])


def fold_transactional(state: DataFrame, deltas: DataFrame, store: str = "wc") -> DataFrame:
    """Skip an attempt whose txid equals the stored one, else add and store its txid.

    Per key, within one txid only the first attempt holding the key can apply
    (it sets the stored txid, so later attempts are skipped).  Across txids in
    ascending order every group applies, except the first one when it equals
    the txid already stored.  Hence
    ``value = v0 + sum(first-attempt deltas) - (first delta if min txid == stored txid)``
    and the stored txid becomes the largest txid seen.
    """
    cur, rest = _split_store(state, store)
    # min_by/max_by keep numeric buffers, so both levels stay hash aggregates.
    first = deltas.groupBy("word", "txid").agg(F.min_by("delta", "attempt").alias("__d"))
    per_word = first.groupBy("word").agg(
        F.sum("__d").alias("__sum"),
        F.min("txid").alias("__firstT"),
        F.min_by("__d", "txid").alias("__firstD"),
        F.max("txid").alias("__maxT"))
    s = cur.select(F.col("field").alias("word"), F.col("value").alias("__v0"),
                   F.col("prev").alias("__p0"), F.col("txid").alias("__t0"))
    j = s.join(per_word, "word", "full_outer")
    touched = F.col("__maxT").isNotNull()
    skip_first = touched & F.col("__t0").isNotNull() & (F.col("__t0") == F.col("__firstT"))
    value = (F.coalesce("__v0", F.lit(0)) + F.col("__sum")
             - F.when(skip_first, F.col("__firstD")).otherwise(F.lit(0)))
    folded = j.select(
        F.lit(store).alias("store"), F.col("word").alias("field"),
        F.when(touched, value).otherwise(F.col("__v0")).cast("bigint").alias("value"),
        F.col("__p0").alias("prev"),
        F.when(touched, F.col("__maxT")).otherwise(F.col("__t0")).alias("txid"))
    return _output(folded, rest, list(STATE_COLUMNS))


def append_versions(history: DeltaTable, deltas: DataFrame, version: int) -> None:
    """Fold later batches into a history under the transactional rule, adding a row for each version that a field commits.

    ``history(VERSION_SCHEMA)`` keeps every version of a field: 0 for the value it was saved with, then one for each batch that
    changed it.  All rows stay readable.  ``deltas`` are attempts as in :func:`attempt_deltas`; of one txid only the first attempt that
    holds a field counts.  Versions are numbered by running sums over ranges of txids, so a field that nearly every batch changes is not one task.
    """
    last = history.read().groupBy("field").agg(F.max_by(F.struct("version", "value", "txid"), "version").alias("last")).select("field", "last.*")
    changes = deltas.groupBy(F.col("word").alias("field"), "txid").agg(F.min_by("delta", "attempt").alias("delta"))
    # A batch that was already applied is not applied again; only the first can be.
    applied = changes.groupBy("field").agg(F.min("txid").alias("txid")).join(last.select("field", "txid"), ["field", "txid"])
    changes = changes.join(applied, ["field", "txid"], "left_anti")
    before = changes.agg(F.min("txid") - 1).first()[0]
    if before is None:
        return
    start = last.join(changes.select("field").distinct(), "field", "left_semi").select(
        "field", F.lit(before).cast("bigint").alias("txid"), F.col("value").alias("delta"), F.col("version").alias("step"), F.lit(False).alias("is_new"))
    rows = start.unionByName(changes.withColumns({"step": F.lit(1).cast("bigint"), "is_new": F.lit(True)}))
    for value, total in (("delta", "value"), ("step", "version")):
        rows = running_aggregate(rows, ["field"], ["txid"], "txid", how="sum", value_col=value, out_col=total)
    history.commit(version, rows.where("is_new"))


def fold_opaque(state: DataFrame, deltas: DataFrame, attempts: DataFrame,
                store: str = "wc") -> DataFrame:
    """Opaque rule: same txid recomputes from ``prev``; a new txid moves value to prev.

    Per key and txid ``T`` the group ends with ``D_T`` = the key's delta in the
    *last* attempt of ``T`` (0 if that attempt lacks the key): once any attempt
    of ``T`` touched the key, every later attempt of ``T`` sets
    ``value = prev + delta``.  A group of a new txid maps
    ``(v, p) -> (v + D_T, v)``; the group of the stored txid, met before any
    other, maps ``(v, p) -> (p + D_T, p)`` — even when no attempt holds the key,
    which restores ``prev`` for keys a failed attempt touched but the replay
    lacks.  Chaining these gives the closed form below.  ``attempts`` carries
    each txid's last attempt (:func:`batch_attempts`); null prev counts as 0.
    """
    d = deltas.join(attempts, "txid", "inner")
    per_txid = (d.groupBy("word", "txid")
                .agg(F.sum(F.when(F.col("attempt") == F.col("last_attempt"), F.col("delta"))
                           .otherwise(F.lit(0))).alias("__D")))
    return _opaque_from_groups(state, per_txid, attempts, store)


def _last_attempt_groups(batches: DataFrame, attempts: DataFrame, text_col: str) -> DataFrame:
    """Per (word, txid) touched: the word's count in the txid's last attempt (0 if absent).

    Sentences are tagged with whether they belong to their batch's last
    attempt before the words are exploded, so one aggregate gives D_T.
    """
    tagged = batches.join(attempts, "txid", "inner").select(
        "txid", (F.col("attempt") == F.col("last_attempt")).alias("__last"), text_col)
    occ = by_key(word_occurrences(tagged, text_col, keep=["txid", "__last"]), tasks_for_text(batches, text_col), ["word", "txid"])
    return occ.groupBy("word", "txid").agg(
        F.sum(F.when(F.col("__last"), F.lit(1)).otherwise(F.lit(0))).alias("__D"))


def _opaque_from_groups(state: DataFrame, per_txid: DataFrame, attempts: DataFrame,
                        store: str) -> DataFrame:
    cur, rest = _split_store(state, store)
    per_word = per_txid.groupBy("word").agg(
        F.count(F.lit(1)).alias("__cnt"),
        F.sum("__D").alias("__sum"),
        F.min("txid").alias("__minT"),
        F.min_by("__D", "txid").alias("__minD"),
        F.max("txid").alias("__maxT"),
        F.max_by("__D", "txid").alias("__maxD"))
    s = (cur.select(F.col("field").alias("word"), F.col("value").alias("__v0"),
                    F.col("prev").alias("__p0"), F.col("txid").alias("__t0"))
         .join(attempts.select(F.col("txid").alias("__t0"), F.lit(True).alias("__t0_seen")),
               "__t0", "left"))
    j = s.join(per_word, "word", "full_outer")

    cnt = F.coalesce(F.col("__cnt"), F.lit(0))
    is_new = F.col("__v0").isNull()
    same_first = F.col("__t0_seen").isNotNull() & (
        (cnt == 0) | (F.col("__t0") <= F.col("__minT")))
    adj = same_first & (cnt > 0) & (F.col("__t0") == F.col("__minT"))
    d_min = F.when(adj, F.col("__minD")).otherwise(F.lit(0))
    v_start = F.when(same_first, F.coalesce(F.col("__p0"), F.lit(0)) + d_min).otherwise(
        F.coalesce(F.col("__v0"), F.lit(0)))
    r_cnt = cnt - F.when(adj, F.lit(1)).otherwise(F.lit(0))
    r_sum = F.coalesce(F.col("__sum"), F.lit(0)) - d_min
    value = F.when(r_cnt > 0, v_start + r_sum).otherwise(v_start)
    prev = (F.when(r_cnt > 0,
                   F.when(is_new & (r_cnt == 1), F.lit(None)).otherwise(value - F.col("__maxD")))
            .otherwise(F.col("__p0")))
    txid = F.when(r_cnt > 0, F.col("__maxT")).otherwise(F.col("__t0"))
    folded = j.select(F.lit(store).alias("store"), F.col("word").alias("field"),
                      value.cast("bigint").alias("value"), prev.cast("bigint").alias("prev"),
                      txid.cast("bigint").alias("txid"))
    return _output(folded, rest, list(STATE_COLUMNS))


def fold_batches(state: DataFrame, batches: DataFrame, rule: str, store: str = "wc",
                 text_col: str = "sentence") -> DataFrame:
    """Apply every attempt of ``batches`` to ``state`` under ``rule``.

    ``rule`` is ``transactional``, ``opaque`` or ``nontransactional``.
    """
    if rule == "opaque":
        attempts = batch_attempts(batches)
        return _opaque_from_groups(state, _last_attempt_groups(batches, attempts, text_col), attempts, store)
    deltas = attempt_deltas(batches, text_col)
    if rule == "transactional":
        return fold_transactional(state, deltas, store)
    if rule == "nontransactional":
        return fold_nontransactional(state, deltas, store)
    raise ValueError(f"unknown rule {rule!r}")
