"""Joins that keep frequent keys in place give the rows of a plain join."""

import collections

import pytest

from tallystream.operators.hot_keys import frequent_keys, join_unique


@pytest.fixture(scope="module")
def rows(spark):
    """A table in which one key holds half of the rows, and some have no key."""
    data = [(7, "a", i) for i in range(500)] + [(i % 90, "b", i) for i in range(400)] + [(None, "a", 1)] * 100
    return spark.createDataFrame(data, "k long, part string, v int")


def test_frequent_keys(rows):
    assert [tuple(r) for r in frequent_keys(rows, ["k", "part"], 10).collect()] == [(7, "a")]
    assert frequent_keys(rows.where("k < 0"), ["k"]).count() == 0
    assert frequent_keys(rows, ["k"], 1).count() == 0


@pytest.mark.parametrize("share", [1, 10, 1000])
def test_join_equals_a_plain_join(spark, rows, share):
    lookup = spark.createDataFrame([(i, p, f"{p}{i}") for i in range(60) for p in "ab"], "k long, part string, name string")
    got = join_unique(rows, lookup, ["k", "part"], share)
    assert got.columns == ["k", "part", "v", "name"]
    expected = rows.join(lookup, ["k", "part"], "left")
    assert collections.Counter(got.collect()) == collections.Counter(expected.collect())
