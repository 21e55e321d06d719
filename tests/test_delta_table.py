"""The table that grows by changes against a dictionary that is updated in place."""

import os
import random
import tempfile

import pytest

from tallystream.session import list_dir
from tallystream.state.delta_table import DeltaTable

SCHEMA = "word STRING, part INT, total BIGINT"


def new_table(spark, **options):
    return DeltaTable(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "table"), SCHEMA, ["word", "part"], **options)


def rows(df):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(set(got))
    return {r[:-1]: r[-1] for r in got}


def test_versions_equal_an_updated_dictionary(spark):
    rnd, table, state, history = random.Random(2), new_table(spark, fan_out=3), {}, {}
    for version in [0, 1, 2, 3, 5, 6, 9, 10, 11, 12]:
        keys = {(rnd.choice(["a", "b", "", None, "é", "c", "d"]), rnd.choice([1, 2, None])) for _ in range(rnd.choice([0, 2, 6]))}
        changes = {k: rnd.choice([None, version]) for k in keys}
        table.commit(version, spark.createDataFrame([(*k, v) for k, v in changes.items()], SCHEMA), {"n": version})
        state |= changes
        history[version] = dict(state)
    assert table.versions() == list(history) and table.meta() == {"n": 12}
    for version, expected in history.items():
        assert rows(table.read(version)) == expected
    wanted = spark.createDataFrame([("a", 1), (None, None), ("zz", 1), ("a", 1)], "word string, part int")
    assert rows(table.read(only=wanted)) == {k: v for k, v in state.items() if k in {("a", 1), (None, None)}}


def test_a_commit_writes_only_its_changes(spark):
    table = new_table(spark, fan_out=100)
    table.commit(1, spark.range(20000).selectExpr("cast(id as string) word", "1 part", "id total"))
    before = set(list_dir(spark, f"{table.root}/runs"))
    table.commit(2, spark.createDataFrame([("5", 1, -1)], SCHEMA))
    new, = set(list_dir(spark, f"{table.root}/runs")) - before
    assert spark.read.parquet(f"{table.root}/runs/{new}").count() == 1
    assert table.read().count() == 20000
    assert rows(table.read(only=spark.createDataFrame([("5", 1, 0)], SCHEMA))) == {("5", 1): -1}


def test_versions_only_grow_and_unfinished_commits_stay_unseen(spark, monkeypatch):
    table, change = new_table(spark), spark.createDataFrame([("a", 1, 1)], SCHEMA)
    assert rows(table.read()) == {} and table.latest() is None
    table.commit(4, change)
    with pytest.raises(ValueError):
        table.commit(4, change)

    def stop(*_):
        raise RuntimeError("stopped")
    monkeypatch.setattr("tallystream.state.delta_table.rename_path", stop)
    with pytest.raises(RuntimeError):
        table.commit(5, spark.createDataFrame([("a", 1, 2)], SCHEMA))
    assert table.versions() == [4] and rows(table.read()) == {("a", 1): 1}


def test_rows_that_are_not_kept_leave_the_table(spark):
    table = new_table(spark, fan_out=2)
    table.commit(1, spark.createDataFrame([("a", 1, 1), ("b", 2, 1)], SCHEMA))
    table.commit(2, spark.createDataFrame([("c", 1, 2), ("d", 3, 2)], SCHEMA), keep="part > 1")
    assert rows(table.read()) == {("b", 2): 1, ("d", 3): 2}
    assert rows(table.read(1)) == {("a", 1): 1, ("b", 2): 1}
    merged = table._describe(2)["runs"][0]["name"]
    assert {r.part for r in spark.read.parquet(f"{table.root}/runs/{merged}").collect()} == {2, 3}
    assert rows(table.read(only=spark.createDataFrame([("b",)], "word string"))) == {("b", 2): 1}
