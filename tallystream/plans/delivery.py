"""Jobs over the delivery log: settlement, dead letters, retry schedule, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystream.operators import delivery as dv
from tallystream.operators.retries import run_retry_rounds
from tallystream.operators.rows import keep_where
from tallystream.session import scratch_path
from tallystream.sources.tables import read_table
from tallystream.state.versions import written


def _inputs(spark: SparkSession, base: str):
    return read_table(spark, base, "delivery_messages"), read_table(spark, base, "delivery_attempts")


def delivery_status(spark: SparkSession, base: str) -> DataFrame:
    """Each message: delivered, dead after two failures, or still pending.

    Writes a table for each of these, from which the rows are read back, and one of the reports for unknown ids.
    """
    paths = dv.write_settlement(*_inputs(spark, base), scratch_path(spark, "delivery-status"))
    return spark.read.parquet(paths["delivered"], paths["dead_letter"], paths["pending"]).select("msg_id", "status", "attempts", "failures")


def dead_letter_table(spark: SparkSession, base: str) -> DataFrame:
    """Messages abandoned at their second failure, with payload and last error."""
    return written(dv.dead_letters(*_inputs(spark, base)), "dead-letters")


def retry_schedule(spark: SparkSession, base: str) -> DataFrame:
    """When each pending message is next due, with exponentially growing delays."""
    return dv.retry_schedule(*_inputs(spark, base))


def delivery_attempt_audit(spark: SparkSession, base: str) -> DataFrame:
    """Reports for unknown ids, after settlement, or repeated; written by issue, so those for unknown ids are set aside."""
    return written(dv.attempt_audit(*_inputs(spark, base)), "attempt-audit", partition_by=["issue"])


def delivery_retry_rounds(spark: SparkSession, base: str) -> DataFrame:
    """What each round of retries did with each message it took, until all are delivered, dead or unreported."""
    rows = run_retry_rounds(*_inputs(spark, base), scratch_path(spark, "retry-rounds"))
    return rows.select("round", "msg_id", "payload", "status", "failures", "due_at")


def reordered_field_filter(spark: SparkSession, base: str) -> DataFrame:
    """Second failures: rows whose (ok, attempt), in that order, are (false, 2)."""
    a = read_table(spark, base, "delivery_attempts")
    return keep_where(a, ["ok", "attempt"], lambda first, second: (~first) & (second == 2)).select(
        "msg_id", "attempt", "ok", "error", "reported_at")


REORDERED_FIELD_FILTER_SQL = """
SELECT msg_id, attempt, ok, error, reported_at FROM delivery_attempts WHERE NOT ok AND attempt = 2
"""

_PER_ATTEMPT = """
  per AS (SELECT msg_id, attempt, bool_or(ok) AS ok,
                 min(reported_at) FILTER (WHERE NOT ok) AS first_fail_at,
                 arg_min(error, reported_at) FILTER (WHERE NOT ok) AS first_fail_err,
                 max(reported_at) FILTER (WHERE NOT ok) AS last_fail_at
          FROM delivery_attempts GROUP BY msg_id, attempt),
  cum AS (SELECT *, sum(CASE WHEN ok THEN 0 ELSE 1 END) OVER (PARTITION BY msg_id ORDER BY attempt
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fails FROM per),
  st AS (SELECT msg_id, min(attempt) FILTER (WHERE ok OR fails = 2) AS settle,
                count(*) AS n_attempts, sum(CASE WHEN ok THEN 0 ELSE 1 END) AS n_fail
         FROM cum GROUP BY msg_id),
  s AS (SELECT st.*, c.ok AS settle_ok, c.fails AS settle_fails, c.first_fail_at, c.first_fail_err
        FROM st LEFT JOIN cum c ON c.msg_id = st.msg_id AND c.attempt = st.settle)
"""

DELIVERY_STATUS_SQL = f"""
WITH {_PER_ATTEMPT}
SELECT m.msg_id,
       CASE WHEN s.settle IS NULL THEN 'pending' WHEN s.settle_ok THEN 'delivered' ELSE 'dead' END AS status,
       coalesce(CASE WHEN s.settle IS NOT NULL THEN s.settle ELSE s.n_attempts END, 0)::INTEGER AS attempts,
       coalesce(CASE WHEN s.settle IS NOT NULL THEN s.settle_fails ELSE s.n_fail END, 0)::INTEGER AS failures
FROM delivery_messages m LEFT JOIN s USING (msg_id)
"""

DELIVERY_ATTEMPT_AUDIT_SQL = f"""
WITH {_PER_ATTEMPT},
  d AS (SELECT msg_id, attempt, ok, error, reported_at, count(*)::BIGINT AS copies
        FROM delivery_attempts GROUP BY ALL)
SELECT * FROM (
  SELECT d.*, CASE WHEN m.msg_id IS NULL THEN 'unknown_id'
                   WHEN d.attempt > s.settle THEN 'after_settled'
                   WHEN d.copies > 1 THEN 'repeated' END AS issue
  FROM d LEFT JOIN delivery_messages m USING (msg_id) LEFT JOIN s USING (msg_id))
WHERE issue IS NOT NULL
"""

DEAD_LETTER_TABLE_SQL = f"""
WITH {_PER_ATTEMPT}
SELECT m.msg_id, m.payload, s.first_fail_at AS dead_at, s.first_fail_err AS last_error
FROM delivery_messages m JOIN s USING (msg_id)
WHERE s.settle IS NOT NULL AND NOT s.settle_ok
"""

RETRY_SCHEDULE_SQL = f"""
WITH {_PER_ATTEMPT},
  lastfail AS (SELECT msg_id, arg_max(last_fail_at, attempt) AS last_fail_at
               FROM per WHERE NOT ok GROUP BY msg_id)
SELECT m.msg_id, coalesce(s.n_fail, 0)::INTEGER AS failures,
       CASE WHEN coalesce(s.n_fail, 0) >= 1
            THEN l.last_fail_at + to_microseconds(CAST(least(60.0, power(2, s.n_fail - 1)) * 1000000 AS BIGINT))
            ELSE m.enqueued_at END AS due_at
FROM delivery_messages m LEFT JOIN s USING (msg_id) LEFT JOIN lastfail l USING (msg_id)
WHERE s.settle IS NULL
"""

DELIVERY_RETRY_ROUNDS_SQL = """
WITH outcome AS (SELECT msg_id, attempt AS round, bool_or(ok) AS ok, max(reported_at) AS reported_at
                 FROM delivery_attempts SEMI JOIN delivery_messages USING (msg_id) GROUP BY ALL),
  tried AS (SELECT r.round, m.*, o.ok, o.reported_at
            FROM (SELECT DISTINCT round FROM outcome) r CROSS JOIN delivery_messages m LEFT JOIN outcome o USING (round, msg_id)),
  counted AS (SELECT *, count(*) FILTER (WHERE ok) OVER so_far AS successes,
                     (count(*) FILTER (WHERE NOT ok) OVER so_far)::INTEGER AS failures,
                     max(CASE WHEN NOT ok THEN {'round': round, 'at': reported_at} END) OVER so_far AS failed
              FROM tried WINDOW so_far AS (PARTITION BY msg_id ORDER BY round)),
  judged AS (SELECT *, CASE WHEN successes > 0 THEN 'delivered' WHEN failures >= 2 THEN 'dead' ELSE 'pending' END AS status FROM counted)
SELECT round, msg_id, payload, status, failures,
       CASE WHEN status = 'pending' THEN coalesce(failed.at + INTERVAL 1 SECOND, enqueued_at) END AS due_at
FROM (SELECT *, lag(status) OVER (PARTITION BY msg_id ORDER BY round) AS before FROM judged)
WHERE before IS NULL OR before = 'pending'
"""
