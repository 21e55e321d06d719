"""Topic totals with saved offset ranges survive failures, repeated records and lost progress."""

import collections
import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from brute import java_split
from tallystream.plans import keyed_streams, topics
from tallystream.sources.replay import stage_table_stream
from tallystream.sources.tables import read_table
from tallystream.state.delta_table import DeltaTable
from tallystream.streaming import ranged


def rows(df):
    return {(r.field, r.value) for r in df.collect()}


def expected(spark, folder):
    """The saved values plus the table form of the totals."""
    totals = collections.Counter({r.word: r["count"] for r in topics.topic_word_totals(spark, folder).collect()})
    saved = {r.field: r.value for r in read_table(spark, folder, "hash_state").where("store = 'wc'").collect()}
    return {(w, saved.get(w, 0) + totals[w]) for w in saved.keys() | totals.keys()}


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_stream_adds_the_totals_of_the_table(spark, data_root, table):
    folder = os.path.join(data_root, table)
    result = keyed_streams.topic_hash_totals_stream(spark, folder)
    assert rows(result) == expected(spark, folder)
    saved = {r.field: r.txid for r in read_table(spark, folder, "hash_state").where("store = 'wc'").collect()}
    counted = {r.word for r in topics.topic_word_totals(spark, folder).collect()}
    for r in result.collect():
        assert r.txid > max(saved.values()) if r.field in counted else r.txid == saved[r.field]


def test_a_crash_between_log_and_commit_changes_nothing(spark, data_root, monkeypatch):
    folder, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-")
    records = read_table(spark, folder, "topic_records")
    store = ranged.store_with_initial(spark, f"{root}/store", read_table(spark, folder, "hash_state").where("store = 'wc'"))
    first, log = store.latest(), ranged.RangeLog(spark, f"{root}/log")

    def run(checkpoint, files):
        stream = stage_table_stream(spark, records, ["partition", "offset"], files, f"{root}/input-{files}")
        ranged.run_ranged_word_totals(stream, records, store, log, checkpoint).awaitTermination()
    whole = DeltaTable.commit

    def stop_at_second(table, version, *rest):
        if version == first + 2:
            raise RuntimeError("stopped")
        whole(table, version, *rest)
    monkeypatch.setattr(DeltaTable, "commit", stop_at_second)
    with pytest.raises(StreamingQueryException):
        run(f"{root}/progress", 3)
    monkeypatch.setattr(DeltaTable, "commit", whole)
    assert store.latest() == first + 1
    saved = log.get(first + 2)
    run(f"{root}/other-progress", 2)  # from the start, and cut in another way
    assert log.get(first + 2) == saved
    assert rows(store.read()) == expected(spark, folder)
    run(f"{root}/third-progress", 5)
    assert rows(store.read()) == expected(spark, folder)
