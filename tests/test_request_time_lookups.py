"""Lookups against totals that are still growing: each request sees the batches committed before it."""

import collections
import datetime

from pyspark.sql import functions as F

from brute import java_split
from tallystream.operators.joins import lookup_sums_as_of
from tallystream.plans import words
from tallystream.sources.tables import read_table

AT = datetime.datetime(2026, 3, 1)


def test_requests_follow_the_commits(spark, odd):
    """A plain walk through all commits and requests in order of time, over tables with nulls and repeated rows."""
    batches, requests = (read_table(spark, odd, t).collect() for t in ("sentence_batches", "lookup_requests"))
    last = collections.defaultdict(int)
    for r in batches:
        last[r.txid] = max(last[r.txid], r.attempt)
    counted = [r for r in batches if r.attempt == last[r.txid]]
    events, committed = [], AT - datetime.timedelta(days=999)
    for txid in sorted(last):
        committed = max([committed, *(r.emitted_at for r in counted if r.txid == txid)])
        events.append((committed, 0, txid))
    events += [(r.requested_at, 1, r.request_id) for r in requests]
    sentences, args, totals, expected = collections.defaultdict(list), {r.request_id: r.args for r in requests}, collections.Counter(), {}
    for r in counted:
        sentences[r.txid] += java_split(r.sentence)
    for _, is_request, key in sorted(events):
        if is_request:
            expected[key] = sum(totals[w] for w in java_split(args[key]))
        else:
            totals.update(sentences[key])
    got = {r.request_id: r["sum"] for r in words.request_time_lookup_sums(spark, odd).collect()}
    assert got == expected
    assert len(set(got.values())) > 10


def test_requests_after_the_last_commit_see_the_final_totals(spark, sf001):
    sb, requests = read_table(spark, sf001, "sentence_batches"), read_table(spark, sf001, "lookup_requests")
    end = sb.agg(F.max("emitted_at")).first()[0]
    late = {r.request_id for r in requests.where(F.col("requested_at") >= F.lit(end)).collect()}
    sums = lambda df: {r.request_id: r["sum"] for r in df.collect() if r.request_id in late}
    assert sums(words.request_time_lookup_sums(spark, sf001)) == sums(words.word_lookup_sums(spark, sf001))


def test_commit_at_the_time_of_a_request_counts(spark):
    requests = spark.createDataFrame([(1, "a a b", AT), (2, "a", AT - datetime.timedelta(seconds=1)), (3, None, AT), (4, "x", AT)],
                                     "request_id long, args string, requested_at timestamp")
    deltas = spark.createDataFrame([("a", 2, AT), ("b", 5, AT - datetime.timedelta(days=1)), ("a", 9, AT + datetime.timedelta(seconds=1))],
                                   "word string, count long, committed_at timestamp")
    assert {tuple(r) for r in lookup_sums_as_of(requests, deltas).collect()} == {(1, 9), (2, 0), (3, 0), (4, 0)}
    assert {r["sum"] for r in lookup_sums_as_of(requests, deltas.where("false")).collect()} == {0}
