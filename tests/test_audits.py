"""Producers' activity against plain Python, over tables with invalid text, null keys and repeated rows."""

import collections
import os

import pytest

from brute import java_split
from tallystream.plans import audits


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_producer_activity(spark, data_root, table):
    folder = os.path.join(data_root, table)
    text = lambda b: None if b is None else bytes(b).decode("utf-8", "replace")
    found = {(r.topic, r.partition, r.offset): r for r in spark.read.parquet(f"{folder}/topic_records.parquet").collect()}
    times, words = collections.defaultdict(list), collections.defaultdict(set)
    for r in found.values():
        times[text(r.key)].append(r.timestamp)
        words[text(r.key)].update(java_split(text(r.value)))
    expected = set()
    for key, at in times.items():
        at.sort()
        gaps = [round((b - a).total_seconds() * 10**6) for a, b in zip(at, at[1:])]
        expected.add((key, len(at), at[0], at[-1], max(gaps, default=0), len(words[key])))
    assert {tuple(r) for r in audits.producer_activity(spark, folder).collect()} == expected
