"""User hooks see nulls and large integers as they are, and bound what a task holds."""

import sys

from pyspark import cloudpickle

from tallystream.operators import user

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # tasks can't import this test
BIG = 9007199254740993  # 2**53 + 1, which a double can't hold


class Sum(user.Combiner):
    def init(self, row):
        return (row["v"] or 0,)

    def combine(self, a, b):
        return (a[0] + b[0],)

    def zero(self):
        return (0,)


class Last(user.Reducer):
    def init(self):
        return (0, None)

    def reduce(self, state, row):
        return (state[0] + 1, row["v"])


class Rows(user.BatchAggregator):
    def init(self, batch, emit):
        return []

    def aggregate(self, state, row, emit):
        return [*state, row["v"]]

    def complete(self, state, emit):
        emit((len(state), state[-1]))


class Echo(user.RowProcessor):
    def execute(self, row):
        return [(row["k"], row["v"])]


class Slices(user.PartitionUpdater):
    def update(self, rows):
        return [(len(rows), rows[-1]["v"])]


def rows(spark):
    return spark.createDataFrame([(None, BIG), (None, None), (None, 1), (BIG, 2), (BIG, None)], "k long, v long")


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_null_keys_merge_and_integers_keep_their_digits(spark):
    df = rows(spark)
    assert result(user.combine_by_key(df, ["k"], Sum(), "s long")) == [(BIG, 2), (None, BIG + 1)]
    assert result(user.fold_by_key(df, ["k"], ["v"], Last(), "n long, v long")) == [(BIG, 2, 2), (None, 3, BIG)]
    assert result(user.aggregate_batches(df, ["k"], ["v"], Rows(), "n long, v long")) == [(2, 2), (3, BIG)]
    assert result(user.process_rows(df, Echo, "k long, v long")) == result(df)
    slices = df.selectExpr("k", "v", "0 as bucket").orderBy("v")
    assert sorted(r.n for r in user.partition_persist(slices, ["k"], "bucket", Slices, "n long, v long").collect()) == [2, 3]


def test_more_keys_than_a_task_holds(spark, monkeypatch):
    monkeypatch.setattr(user, "HELD_KEYS", 7)
    monkeypatch.setattr(user, "HELD_ROWS", 5)
    df = spark.range(1000).selectExpr("id % 100 as k", "id as v")
    assert result(user.combine_by_key(df, ["k"], Sum(), "s long")) == result(df.groupBy("k").sum("v"))


def test_larger_tables_replay_as_more_files():
    from tallystream.plans.streams import files_per_batch
    assert files_per_batch(1000) == 1
    assert files_per_batch(10 << 40) > 10_000
