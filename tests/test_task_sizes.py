"""What one task counts or remembers is bounded by the text dealt to it, not by the size of the files."""

import pytest

from tallystream.operators import partitioning as pt
from tallystream.sources import topic as tp
from tallystream.state import hash_store as hs
from tallystream.state.delta_table import DeltaTable
from tallystream.streaming import keyed


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(pt, "TASK_TEXT_BYTES", 1000)


def _batches(spark):
    return spark.range(0, 1000, 1, 1).selectExpr("id div 10 AS txid", "CAST(id % 2 AS INT) AS attempt", "id AS seq", "concat('the w', id % 7) AS sentence",
                                                 "timestamp_seconds(1000000 + id) AS emitted_at")


def test_tasks_follow_the_text(spark, small_tasks):
    df = spark.createDataFrame([("x" * 84,)] * 99 + [(None,)], "text STRING")
    assert pt.tasks_for_text(df, "text") == 10
    assert pt.tasks_for_text(df.where("false"), "text") == spark.sparkContext.defaultParallelism


def test_attempts_are_counted_in_bounded_tasks(spark, small_tasks):
    batches = _batches(spark)
    deltas = hs.attempt_deltas(batches)
    assert deltas.rdd.getNumPartitions() >= 20
    assert deltas.where("word = 'the'").selectExpr("sum(delta)", "count(*)").first()[:] == (1000, 200)
    last = hs.attempt_deltas(batches, last_attempts=hs.batch_attempts(batches))
    assert last.where("is_last <> (attempt = 1)").count() == 0 and last.count() == deltas.count()


def test_archived_records_are_told_apart_in_bounded_tasks(spark, small_tasks):
    once = spark.range(500).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "CAST(repeat('v', 50) AS BINARY) AS value")
    found = tp.distinct_records(once.union(once))
    assert found.rdd.getNumPartitions() >= 60
    assert found.count() == 500


def test_expiring_counts_are_kept_in_bounded_tasks(spark, small_tasks, tmp_path):
    _batches(spark).write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(_batches(spark).schema).parquet(str(tmp_path / "in"))
    table = DeltaTable(spark, str(tmp_path / "hours"), keyed.EXPIRING_SCHEMA, ["txid", "hour", "word"])
    keyed.run_expiring_totals(stream, table, str(tmp_path / "checkpoint")).awaitTermination()
    assert len(list((tmp_path / "hours").glob("runs/*/part-*.parquet"))) >= 20
    assert {r.word: r["count"] for r in keyed.expiring_totals(table).collect()}["the"] == 500
