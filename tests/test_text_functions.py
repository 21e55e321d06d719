from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F


import brute
from tallystream.functions import (decode_utf8, is_utf8, long_from_bytes, long_to_bytes, split_words,
                                   state_from_json, state_to_json, upper_text, wrap_message)


def test_split_edge_cases(spark):
    cases = ["", "   ", "a  b ", " a", "a\nb c", "a\t ", None, "x　 ", "the cow  "]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)], "i INT, s STRING")
    got = {r.i: r.w for r in df.select("i", split_words("s").alias("w")).collect()}
    assert got[0] == [""]
    assert got[1] == []
    assert got[2] == ["a", "", "b"]
    assert got[3] == ["", "a"]
    assert got[4] == ["a\nb", "c"]
    assert got[5] == ["a\t"]
    assert got[6] is None
    assert got[7] == ["x　"]
    assert got[8] == ["the", "cow"]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t\nß", max_size=8), min_size=1, max_size=20))
def test_split_agrees_with_single_space_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, s STRING")
    got = {r.i: list(r.w) for r in df.select("i", split_words("s").alias("w")).collect()}
    assert got == {i: brute.java_split(t) for i, t in enumerate(texts)}


def test_utf8_repair_matches_maximal_subpart_replacement(spark):
    # Byte strings made up for the test, several deliberately ill-formed.
    samples = [b"hello", "你好".encode(), b"a\xffb", b"\xed\xa0\x80", b"\xc0\xaf", b"\xe0\x80\xaf",
               b"\xf4\x90\x80\x80", b"\xf0\x9f\x98", b"ok\xe2\x82", b"", None]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i INT, b BINARY")
    rows = {r.i: r for r in df.select("i", decode_utf8("b").alias("t"), is_utf8("b").alias("ok")).collect()}
    for i, s in enumerate(samples):
        if s is None:
            assert rows[i].t is None and rows[i].ok is None
            continue
        assert rows[i].t == s.decode("utf-8", errors="replace")
        try:
            s.decode("utf-8")
            valid = True
        except UnicodeDecodeError:
            valid = False
        assert rows[i].ok == valid
    assert rows[2].t == "a�b"


def test_long_codec_round_trip(spark):
    vals = [0, 1, -1, 2**63 - 1, -(2**63), 42, None]
    df = spark.createDataFrame([(v,) for v in vals], "v BIGINT")
    out = df.select("v", long_to_bytes("v").alias("b")).select("v", "b", long_from_bytes("b").alias("back"))
    for r in out.collect():
        assert r.back == r.v
        if r.v is not None:
            assert bytes(r.b) == r.v.to_bytes(8, "big", signed=True)
    four = spark.createDataFrame([(b"\xff\xff\xff\xff",), (b"",), (b"12345",)], "b BINARY")
    assert [r.x for r in four.select(long_from_bytes("b").alias("x")).collect()] == [None, None, None]


def test_upper_and_template(spark):
    df = spark.createDataFrame([("straße",), ("ﬁnal",), (None,), ("hello",)], "s STRING")
    rows = df.select(upper_text("s").alias("u"), wrap_message("s").alias("m")).collect()
    assert [r.u for r in rows] == ["STRASSE", "FINAL", None, "HELLO"]
    assert [r.m for r in rows] == ["I'm straße !", "I'm ﬁnal !", "I'm null !", "I'm hello !"]


def test_state_json_round_trip(spark):
    df = spark.createDataFrame([(10, 5, 7), (3, 2, None)], "value BIGINT, txid BIGINT, prev BIGINT")
    out = df.select(state_to_json("value", "txid", "prev").alias("j"))
    texts = [r.j for r in out.collect()]
    assert '"prev":null' in texts[1]
    back = out.select(state_from_json("j").alias("s")).select("s.*").collect()
    assert [tuple(r) for r in back] == [(10, 5, 7), (3, 2, None)]


@settings(max_examples=10, deadline=None)
@given(st.integers(1, 9), st.integers(0, 1000))
def test_word_counts_do_not_depend_on_partitioning(spark, parts, seed):
    from tallystream.operators.words import count_words
    texts = ["the cow  jumped", "", "   ", "the the", None, "a\\tb c ", "ß ß"] * 5
    df = spark.createDataFrame([(t,) for t in texts], "s STRING")
    base = {r.word: r["count"] for r in count_words(df, "s").collect()}
    cut = df.repartition(parts).sortWithinPartitions((F.rand(seed)))
    assert {r.word: r["count"] for r in count_words(cut, "s").collect()} == base
