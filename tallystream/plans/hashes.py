"""Jobs that fold the batched sentences into the saved hash store, and read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.codec import state_to_json
from tallystream.operators.joins import lookup_sums, request_words
from tallystream.session import scratch_path
from tallystream.sources.tables import read_table
from tallystream.state import hash_store as hs
from tallystream.state.delta_table import DeltaTable
from tallystream.state.versions import written


def _inputs(spark: SparkSession, base: str):
    return read_table(spark, base, "hash_state"), read_table(spark, base, "sentence_batches")


def transactional_hash_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word counts folded into store ``wc``; an identical replayed batch is not counted twice.  Written as a new version of the store."""
    return written(hs.fold_batches(*_inputs(spark, base), "transactional").select("store", "field", "value", "txid"), "transactional-store")


def opaque_hash_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word counts folded into store ``wc`` keeping prev; exact even when a replay differs.  Written as a new version of the store."""
    return written(hs.fold_batches(*_inputs(spark, base), "opaque"), "opaque-store")


def nontransactional_hash_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word counts folded into store ``wc`` without a replay guard: replays count again."""
    state, batches = _inputs(spark, base)
    return hs.fold_batches(state, batches, "nontransactional")


def hash_totals_restart(spark: SparkSession, base: str, stop_txid: int | None = None) -> DataFrame:
    """Opaque totals run in two legs around a stop, ending equal to one uninterrupted run.

    Leg 1 applies batches up to the stop batch and saves the state (a table
    written under the checkpoint folder); leg 2 starts from the saved table
    and applies every batch from the stop batch on, sending it again.  The
    stop batch defaults to the median txid.
    """
    from tallystream.state.versions import VersionedTable
    state, batches = _inputs(spark, base)
    if stop_txid is None:
        stop_txid = batches.select(F.percentile_approx("txid", 0.5)).first()[0]
    saved = VersionedTable(spark, scratch_path(spark, "hash_totals_restart"))
    leg1 = hs.fold_batches(state, batches.filter(F.col("txid") <= stop_txid), "opaque")
    saved.commit(leg1, version=0, meta={"last_txid": int(stop_txid)})
    resumed = saved.read(saved.latest())
    return hs.fold_batches(resumed, batches.filter(F.col("txid") >= stop_txid), "opaque")


def hash_store_lookup_sums(spark: SparkSession, base: str) -> DataFrame:
    """Lookup requests answered from store ``wc`` after the transactional folds.  Only the requested words are folded."""
    state, batches = _inputs(spark, base)
    requests = read_table(spark, base, "lookup_requests")
    asked = request_words(requests, "request_id", "args").select("word").distinct()
    store = state.where("store = 'wc'").join(asked.withColumnRenamed("word", "field"), "field", "left_semi")
    totals = hs.fold_transactional(store, hs.attempt_deltas(batches).join(asked, "word", "left_semi"))
    return lookup_sums(requests, totals, key_col="field", value_col="value")


def state_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Each word of each request with its stored value in ``wc`` (null on a miss)."""
    words = request_words(read_table(spark, base, "lookup_requests"), "request_id", "args")
    state = read_table(spark, base, "hash_state").filter(F.col("store") == "wc").select(
        F.col("field").alias("word"), "value")
    return (words.join(state, "word", "left")
            .select("request_id", F.col("position").cast("int").alias("position"), "word", "value"))


_WORDS = ("CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
          "ELSE string_split(rtrim({t}, ' '), ' ') END")

STATE_LOOKUP_SQL = f"""
SELECT w.request_id, w.position, w.word, s.value
FROM (SELECT request_id, (generate_subscripts(ws, 1) - 1)::INTEGER AS position, unnest(ws) AS word
      FROM (SELECT request_id, {_WORDS.format(t='args')} AS ws FROM lookup_requests) r) w
LEFT JOIN (SELECT field, value FROM hash_state WHERE store = 'wc') s ON s.field = w.word
"""

NONTRANSACTIONAL_HASH_TOTALS_SQL = f"""
WITH d AS (SELECT word, count(*) AS delta
           FROM (SELECT unnest({_WORDS.format(t='sentence')}) AS word FROM sentence_batches) x GROUP BY word),
     s AS (SELECT field, value FROM hash_state WHERE store = 'wc')
SELECT 'wc' AS store, coalesce(s.field, d.word) AS field, (coalesce(s.value, 0) + coalesce(d.delta, 0))::BIGINT AS value
FROM s FULL OUTER JOIN d ON s.field = d.word
UNION ALL
SELECT store, field, value FROM hash_state WHERE store <> 'wc'
"""


def state_export_json(spark: SparkSession, base: str) -> DataFrame:
    """Each stored counter with its txid and prev as one JSON string."""
    hs_df = read_table(spark, base, "hash_state")
    return hs_df.select("store", "field", state_to_json("value", "txid", "prev").alias("state"))

STATE_EXPORT_JSON_SQL = """
SELECT store, field, json_object('value', value, 'txid', txid, 'prev', prev)::VARCHAR AS state FROM hash_state
"""

TRANSACTIONAL_HASH_TOTALS_SQL = f"""
WITH w AS (SELECT txid, attempt, unnest({_WORDS.format(t='sentence')}) AS word FROM sentence_batches),
  d AS (SELECT txid, attempt, word, count(*) AS delta FROM w GROUP BY txid, attempt, word),
  f AS (SELECT word, txid, arg_min(delta, attempt) AS d FROM d GROUP BY word, txid),
  pw AS (SELECT word, sum(d) AS s, min(txid) AS min_t, arg_min(d, txid) AS min_d, max(txid) AS max_t
         FROM f GROUP BY word),
  st AS (SELECT field, value, prev, txid FROM hash_state WHERE store = 'wc')
SELECT 'wc' AS store, coalesce(st.field, pw.word) AS field,
       (CASE WHEN pw.word IS NULL THEN st.value
             ELSE coalesce(st.value, 0) + pw.s - CASE WHEN st.txid = pw.min_t THEN pw.min_d ELSE 0 END
        END)::BIGINT AS value,
       CASE WHEN pw.word IS NULL THEN st.txid ELSE pw.max_t END AS txid
FROM st FULL OUTER JOIN pw ON st.field = pw.word
UNION ALL
SELECT store, field, value, txid FROM hash_state WHERE store <> 'wc'
"""

HASH_STORE_LOOKUP_SUMS_SQL = f"""
WITH t AS ({TRANSACTIONAL_HASH_TOTALS_SQL})
SELECT r.request_id, coalesce(sum(t.value), 0)::BIGINT AS sum
FROM lookup_requests r
LEFT JOIN (SELECT request_id, unnest({_WORDS.format(t='args')}) AS word FROM lookup_requests) w
  ON w.request_id = r.request_id
LEFT JOIN (SELECT field, value FROM t WHERE store = 'wc') t ON t.field = w.word
GROUP BY r.request_id
"""

OPAQUE_HASH_TOTALS_SQL = f"""
WITH la AS (SELECT txid, max(attempt) AS last_attempt FROM sentence_batches GROUP BY txid),
  w AS (SELECT s.txid, (s.attempt = la.last_attempt) AS is_last, unnest({_WORDS.format(t='s.sentence')}) AS word
        FROM sentence_batches s JOIN la USING (txid)),
  g AS (SELECT word, txid, sum(CASE WHEN is_last THEN 1 ELSE 0 END) AS dd FROM w GROUP BY word, txid),
  pw AS (SELECT word, count(*) AS cnt, sum(dd) AS s, min(txid) AS min_t, arg_min(dd, txid) AS min_d,
                max(txid) AS max_t, arg_max(dd, txid) AS max_d FROM g GROUP BY word),
  st AS (SELECT h.field, h.value AS v0, h.prev AS p0, h.txid AS t0, (la.txid IS NOT NULL) AS t0_seen
         FROM hash_state h LEFT JOIN la ON la.txid = h.txid WHERE h.store = 'wc'),
  j AS (SELECT coalesce(st.field, pw.word) AS field, st.v0, st.p0, st.t0, coalesce(st.t0_seen, false) AS t0_seen,
               coalesce(pw.cnt, 0) AS cnt, pw.s, pw.min_t, pw.min_d, pw.max_t, pw.max_d
        FROM st FULL OUTER JOIN pw ON st.field = pw.word),
  k AS (SELECT *, coalesce(t0_seen AND (cnt = 0 OR t0 <= min_t), false) AS same_first FROM j),
  m AS (SELECT *, coalesce(same_first AND cnt > 0 AND t0 = min_t, false) AS adj FROM k),
  o AS (SELECT *, CASE WHEN adj THEN min_d ELSE 0 END AS dmin FROM m),
  p AS (SELECT *, CASE WHEN same_first THEN coalesce(p0, 0) + dmin ELSE coalesce(v0, 0) END AS v_start,
               cnt - CASE WHEN adj THEN 1 ELSE 0 END AS r_cnt, coalesce(s, 0) - dmin AS r_sum FROM o)
SELECT 'wc' AS store, field,
       (CASE WHEN r_cnt > 0 THEN v_start + r_sum ELSE v_start END)::BIGINT AS value,
       (CASE WHEN r_cnt > 0 THEN (CASE WHEN v0 IS NULL AND r_cnt = 1 THEN NULL ELSE v_start + r_sum - max_d END)
             ELSE p0 END)::BIGINT AS prev,
       (CASE WHEN r_cnt > 0 THEN max_t ELSE t0 END)::BIGINT AS txid
FROM p
UNION ALL
SELECT store, field, value, prev, txid FROM hash_state WHERE store <> 'wc'
"""

TRANSACTIONAL_HASH_TOTALS_STREAM_SQL = f"""
SELECT store, field, value, txid FROM ({TRANSACTIONAL_HASH_TOTALS_SQL})
"""


def hash_state_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every version of each counter of store ``wc``: the saved one, and one for each batch that changed it."""
    state, batches = _inputs(spark, base)
    history = DeltaTable(spark, scratch_path(spark, "hash-versions"), hs.VERSION_SCHEMA, ["field", "version"])
    saved = state.where("store = 'wc'").select("field", F.lit(0).cast("bigint").alias("version"), "value", "txid").distinct()
    history.commit(0, saved)
    hs.append_versions(history, hs.attempt_deltas(batches), 1)
    return history.read()


HASH_STATE_VERSIONS_SQL = f"""
WITH w AS (SELECT txid, attempt, unnest({_WORDS.format(t='sentence')}) AS field FROM sentence_batches),
  d AS (SELECT txid, attempt, field, count(*) AS delta FROM w GROUP BY ALL),
  f AS (SELECT field, txid, arg_min(delta, attempt) AS delta, txid = min(txid) OVER (PARTITION BY field) AS is_first FROM d GROUP BY field, txid),
  st AS (SELECT DISTINCT field, value, txid FROM hash_state WHERE store = 'wc'),
  c AS (SELECT f.*, coalesce(st.value, 0) AS value FROM f LEFT JOIN st USING (field) WHERE NOT coalesce(is_first AND st.txid = f.txid, false))
SELECT field, 0::BIGINT AS version, value, txid FROM st
UNION ALL
SELECT field, row_number() OVER so_far, (value + sum(delta) OVER so_far)::BIGINT, txid FROM c WINDOW so_far AS (PARTITION BY field ORDER BY txid)
"""
