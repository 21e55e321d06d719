"""Rounds of retries: saved between rounds, resumed after a stop, and equal to settling the whole log at once."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallystream.operators import retries
from tallystream.plans import delivery
from tallystream.sources.tables import read_table
from tallystream.state.versions import VersionedTable

AT = datetime.datetime(2026, 3, 1)


def at(seconds):
    return AT + datetime.timedelta(seconds=seconds)


@pytest.fixture
def log(spark):
    """Made-up messages, and reports of which some are repeated, late or for ids that don't exist."""
    messages = [(1, "a", AT), (2, "b", AT), (3, None, AT), (4, "d", at(5)), (5, "e", AT)]
    reports = [(1, 1, True, 1), (2, 1, False, 1), (2, 1, False, 3), (2, 1, False, 3), (2, 2, True, 9), (3, 1, False, 2), (3, 2, False, 4),
               (3, 4, True, 8), (5, 2, False, 7), (5, 4, False, 6), (9, 1, False, 1), (9, 3, True, 1), (1, 2, False, 5)]
    return (spark.createDataFrame(messages, "msg_id long, payload string, enqueued_at timestamp"),
            spark.createDataFrame([(i, n, ok, None, at(s)) for i, n, ok, s in reports],
                                  "msg_id long, attempt int, ok boolean, error string, reported_at timestamp"))


EXPECTED = {(1, 1, "a", "delivered", 0, None), (1, 2, "b", "pending", 1, at(4)), (1, 3, None, "pending", 1, at(3)), (1, 4, "d", "pending", 0, at(5)),
            (1, 5, "e", "pending", 0, AT), (2, 2, "b", "delivered", 1, None), (2, 3, None, "dead", 2, None), (2, 4, "d", "pending", 0, at(5)),
            (2, 5, "e", "pending", 1, at(8)), (4, 4, "d", "pending", 0, at(5)), (4, 5, "e", "dead", 2, None)}


def rows(df):
    return {tuple(r) for r in df.select("round", "msg_id", "payload", "status", "failures", "due_at").collect()}


def test_rounds_are_written_and_returned(spark, log):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "retries")
    assert rows(retries.run_retry_rounds(*log, out)) == EXPECTED == rows(retries.read_rounds(spark, out))
    table = lambda name: VersionedTable(spark, f"{out}/{name}")
    assert {r.msg_id for r in table("rejected").read(0).collect()} == {9}
    assert {r.payload for r in table("rounds").read(4).where("status = 'dead'").collect()} == {"e"}


def test_a_stopped_run_goes_on_from_saved_messages(spark, log, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "retries")
    whole, calls = retries.retry_round, []

    def stop_in_second_round(pending, *rest):
        calls.append(pending)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return whole(pending, *rest)
    monkeypatch.setattr(retries, "retry_round", stop_in_second_round)
    with pytest.raises(RuntimeError):
        retries.run_retry_rounds(*log, out)
    assert rows(retries.run_retry_rounds(*log, out)) == EXPECTED
    assert len(calls) == 4  # the first round wasn't run again


def test_no_reports(spark, log):
    messages, reports = log
    assert rows(retries.run_retry_rounds(messages, reports.where("false"), os.path.join(tempfile.mkdtemp(prefix="run-"), "r"))) == set()


def test_last_rows_equal_delivery_status(spark, sf001):
    last = delivery.delivery_retry_rounds(spark, sf001).groupBy("msg_id").agg(F.max(F.struct("round", "status", "failures")).alias("last"))
    got = {(r.msg_id, r.last.status, r.last.failures) for r in last.collect()}
    assert got == {(r.msg_id, r.status, r.failures) for r in delivery.delivery_status(spark, sf001).collect()}
    assert len(got) == read_table(spark, sf001, "delivery_messages").count()
