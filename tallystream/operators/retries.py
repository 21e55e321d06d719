"""Sending failed messages again, round by round, until each is delivered or dead.

A round hands every pending message to its handler once more, and a log holds what came of it.  Each
round starts from the pending messages that the round before saved, with their payload, failures and due
time, and writes what became of them: one table version per round, parted by status, so the dead
letters are a part of it.  A round that was written completely is never run again, so a job that was
stopped goes on with the round it was in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.delivery import MAX_FAILURES
from tallystream.state.versions import VersionedTable

RETRY_DELAY_S = 1
ROUND_SCHEMA = "msg_id BIGINT, payload STRING, failures INT, due_at TIMESTAMP, status STRING"


def first_pending(messages: DataFrame) -> DataFrame:
    """All messages as the pending table that the first round starts from; each is due at once."""
    return messages.select("msg_id", "payload", F.lit(0).alias("failures"), F.col("enqueued_at").alias("due_at"))


def retry_round(pending: DataFrame, outcomes: DataFrame, max_failures: int = MAX_FAILURES, delay_s: int = RETRY_DELAY_S) -> DataFrame:
    """``pending`` after one more attempt, with its new ``status``.

    ``outcomes(msg_id, ok, reported_at)`` has one row for each message that was reported.  A message without a
    report stays as it is.  A failed one is due ``delay_s`` after its report, or dead at its ``max_failures``-th failure.
    """
    tried = pending.join(outcomes.select("msg_id", "ok", "reported_at"), "msg_id", "left")
    failed = ~F.coalesce("ok", F.lit(True))
    failures = F.col("failures") + failed.cast("int")
    status = F.when(F.col("ok"), "delivered").when(failures >= max_failures, "dead").otherwise("pending")
    due = F.when(failed, F.col("reported_at") + F.make_interval(secs=F.lit(delay_s))).otherwise(F.col("due_at"))
    return tried.select("msg_id", "payload", failures.alias("failures"), F.when(status == "pending", due).alias("due_at"), status.alias("status"))


def run_retry_rounds(messages: DataFrame, attempts: DataFrame, out_dir: str, max_failures: int = MAX_FAILURES,
                     delay_s: int = RETRY_DELAY_S) -> DataFrame:
    """Run one round for each attempt number of the log, and return all their rows.

    Under ``out_dir`` it keeps the versioned tables ``rejected`` (reports for unknown ids), ``outcomes`` (one row per
    message and attempt, however often it was reported; ok if any report is) and ``rounds`` (a version for each round).
    What is complete there is not written again, so the same call resumes a run that was stopped.
    """
    spark = messages.sparkSession
    rejected, outcomes, rounds = (VersionedTable(spark, f"{out_dir.rstrip('/')}/{name}") for name in ("rejected", "outcomes", "rounds"))
    if not rejected.has(0):
        rejected.commit(attempts.join(messages, "msg_id", "left_anti"), 0)
    if not outcomes.has(0):
        known = attempts.groupBy("msg_id", "attempt").agg(F.bool_or("ok").alias("ok"), F.max("reported_at").alias("reported_at"))
        outcomes.commit(known.join(messages, "msg_id", "left_semi"), 0, partition_by=["attempt"])
    log = outcomes.read(0, "msg_id BIGINT, ok BOOLEAN, reported_at TIMESTAMP, attempt INT")
    pending = first_pending(messages)
    for number in sorted(r.attempt for r in log.select("attempt").distinct().collect()):
        if not rounds.has(number):
            after = retry_round(pending, log.where(F.col("attempt") == number), max_failures, delay_s)
            rounds.commit(after, number, partition_by=["status"])
        pending = rounds.read(number, ROUND_SCHEMA).where("status = 'pending'").drop("status")
    return read_rounds(spark, out_dir)


def read_rounds(spark: SparkSession, out_dir: str) -> DataFrame:
    """What each round did with each message it took; ``status = 'dead'`` selects the dead letters."""
    rounds = VersionedTable(spark, f"{out_dir.rstrip('/')}/rounds")
    none = spark.createDataFrame([], f"round INT, {ROUND_SCHEMA}")
    return reduce(DataFrame.unionByName, [rounds.read(n, ROUND_SCHEMA).withColumn("round", F.lit(n)) for n in rounds.versions()], none)
