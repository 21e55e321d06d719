"""Bounded retry: settling messages from a log of attempt outcomes.

Each message is handed to a handler that may fail.  Outcome reports are
rows ``(msg_id, attempt, ok, error, reported_at)``.  Reports are read by attempt
number, not by report time; repeated identical reports count once and an
attempt is ok if any of its reports is ok.  Walking attempts upward a message
settles at its first ok attempt (delivered) or at its ``max_failures``-th
failed attempt (dead); later reports are ignored.  Otherwise it is pending and
is carried to the next run, due again after an exponentially growing delay.

All steps are aggregates keyed by ``msg_id``: reports are first reduced to one
row per (msg_id, attempt), so a message flooded with repeated reports still
costs one small row per attempt number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_FAILURES = 2
# Retry delay: initial * factor ** (failures - 1), capped (seconds).
BACKOFF_INITIAL_S = 1.0
BACKOFF_FACTOR = 2.0
BACKOFF_CAP_S = 60.0


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """One row per (msg_id, attempt): ok if any report is ok, and the failed reports' times.

    ``fail_first`` is the earliest failed report as (reported_at, error);
    ``fail_last_at`` the latest failed report time.
    """
    failed = ~F.col("ok")
    return attempts.groupBy("msg_id", "attempt").agg(
        F.bool_or("ok").alias("ok"),
        F.min(F.when(failed, F.struct("reported_at", "error"))).alias("fail_first"),
        F.max(F.when(failed, F.col("reported_at"))).alias("fail_last_at"))


def settle(attempts: DataFrame, max_failures: int = MAX_FAILURES) -> DataFrame:
    """Per reported msg_id: status, settling attempt, attempts and failures counts.

    Columns: msg_id, status, settled_at_attempt (null while pending), attempts,
    failures, dead_at, last_error, last_fail_at.
    """
    per = attempt_outcomes(attempts)
    w = Window.partitionBy("msg_id").orderBy("attempt").rowsBetween(Window.unboundedPreceding, 0)
    per = per.withColumn("__fails", F.sum(F.when(~F.col("ok"), 1).otherwise(0)).over(w))
    settles = F.col("ok") | ((~F.col("ok")) & (F.col("__fails") == max_failures))
    per = per.withColumn("__settles", settles)
    g = per.groupBy("msg_id").agg(
        F.min(F.when(F.col("__settles"), F.struct("attempt", "ok", "__fails", "fail_first"))).alias("__s"),
        F.count(F.lit(1)).alias("__n_attempts"),
        F.sum(F.when(~F.col("ok"), 1).otherwise(0)).alias("__n_fail"),
        F.max(F.when(~F.col("ok"), F.struct("attempt", "fail_last_at"))).alias("__last_fail"))
    settled = F.col("__s").isNotNull()
    status = (F.when(~settled, F.lit("pending"))
              .when(F.col("__s.ok"), F.lit("delivered"))
              .otherwise(F.lit("dead")))
    return g.select(
        "msg_id", status.alias("status"),
        F.col("__s.attempt").alias("settled_at_attempt"),
        F.when(settled, F.col("__s.attempt")).otherwise(F.col("__n_attempts")).cast("int").alias("attempts"),
        F.when(settled, F.col("__s.__fails")).otherwise(F.col("__n_fail")).cast("int").alias("failures"),
        F.when(settled & ~F.col("__s.ok"), F.col("__s.fail_first.reported_at")).alias("dead_at"),
        F.when(settled & ~F.col("__s.ok"), F.col("__s.fail_first.error")).alias("last_error"),
        F.col("__last_fail.fail_last_at").alias("last_fail_at"))


def settled_messages(messages: DataFrame, attempts: DataFrame, max_failures: int = MAX_FAILURES, initial_s: float = BACKOFF_INITIAL_S,
                     factor: float = BACKOFF_FACTOR, cap_s: float = BACKOFF_CAP_S) -> DataFrame:
    """One row per message with all that the log says of it.

    Columns: msg_id, payload, status, attempts, failures (no reports: pending, 0, 0), dead_at, last_error, and due_at while
    pending: last failure + min(cap, initial * factor^(failures-1)), or when it was enqueued if it never failed.
    """
    j = messages.select("msg_id", "payload", "enqueued_at").join(settle(attempts, max_failures), "msg_id", "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("int")
    status = F.coalesce(F.col("status"), F.lit("pending"))
    delay_us = (F.least(F.lit(cap_s), F.lit(initial_s) * F.pow(F.lit(factor), failures - 1)) * 1_000_000).cast("bigint")
    due = F.when(failures >= 1, F.timestamp_micros(F.unix_micros("last_fail_at") + delay_us)).otherwise(F.col("enqueued_at"))
    return j.select("msg_id", "payload", status.alias("status"), F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
                    failures.alias("failures"), "dead_at", "last_error", F.when(status == "pending", due).alias("due_at"))


def delivery_status(messages: DataFrame, attempts: DataFrame,
                    max_failures: int = MAX_FAILURES) -> DataFrame:
    """One row per message: msg_id, status, attempts, failures (no reports: pending, 0, 0)."""
    return settled_messages(messages, attempts, max_failures).select("msg_id", "status", "attempts", "failures")


def dead_letters(messages: DataFrame, attempts: DataFrame,
                 max_failures: int = MAX_FAILURES) -> DataFrame:
    """Messages abandoned at their last allowed failure, with payload and the error seen."""
    s = settle(attempts, max_failures).filter(F.col("status") == "dead")
    return (messages.select("msg_id", "payload").join(s, "msg_id", "inner")
            .select("msg_id", "payload", "dead_at", "last_error"))


def retry_schedule(messages: DataFrame, attempts: DataFrame, max_failures: int = MAX_FAILURES,
                   initial_s: float = BACKOFF_INITIAL_S, factor: float = BACKOFF_FACTOR,
                   cap_s: float = BACKOFF_CAP_S) -> DataFrame:
    """When each pending message is due: last failure + min(cap, initial * factor^(f-1)).

    A message with no report yet is due when it was enqueued.
    """
    rows = settled_messages(messages, attempts, max_failures, initial_s, factor, cap_s)
    return rows.where("status = 'pending'").select("msg_id", "failures", "due_at")


def attempt_audit(messages: DataFrame, attempts: DataFrame,
                  max_failures: int = MAX_FAILURES) -> DataFrame:
    """Problems in the outcome log, one row per distinct report.

    ``unknown_id`` (no such message), else ``after_settled`` (attempt above
    the settling one), else ``repeated`` (the report occurs more than once).
    """
    cols = ["msg_id", "attempt", "ok", "error", "reported_at"]
    distinct = attempts.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    s = settle(attempts, max_failures).select("msg_id", "settled_at_attempt")
    known = messages.select("msg_id", F.lit(True).alias("__known"))
    j = distinct.join(known, "msg_id", "left").join(s, "msg_id", "left")
    issue = (F.when(F.col("__known").isNull(), F.lit("unknown_id"))
             .when(F.col("attempt") > F.col("settled_at_attempt"), F.lit("after_settled"))
             .when(F.col("copies") > 1, F.lit("repeated")))
    return (j.select(*cols, "copies", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


def write_settlement(messages: DataFrame, attempts: DataFrame, out_dir: str,
                     max_failures: int = MAX_FAILURES) -> dict[str, str]:
    """Write delivered, dead-letter, pending and rejected-report tables under ``out_dir``.

    The log is settled once for all of them.  The first three share their columns: msg_id, payload, status, attempts,
    failures, dead_at, last_error and due_at, so the next run can pick up pending messages from their table alone.
    Reports for unknown ids go to ``rejected`` instead of being applied.  Returns the paths written.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("delivered", "dead_letter", "pending", "rejected")}
    settled = settled_messages(messages, attempts, max_failures).persist()
    try:
        for name, status in (("delivered", "delivered"), ("dead_letter", "dead"), ("pending", "pending")):
            settled.where(F.col("status") == status).write.parquet(paths[name])
    finally:
        settled.unpersist()
    attempts.join(messages, "msg_id", "left_anti").distinct().write.parquet(paths["rejected"])
    return paths
