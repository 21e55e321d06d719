"""Small worked examples: sentence cycles, lookups, row operators, joins, state rules, retries."""

import datetime

from pyspark.sql import functions as F

from tallystream.operators import aggregate as agg
from tallystream.operators import delivery as dv
from tallystream.operators import rows as ro
from tallystream.operators.joins import lookup_sums, per_batch_join
from tallystream.operators.ordered import running_aggregate
from tallystream.operators.words import count_words, word_occurrences
from tallystream.sources import topic as tp
from tallystream.state import hash_store as hs
from tallystream.state import wide_column as wc

CYCLE = ["the cow jumped over the moon", "the man went to the store and bought some candy",
         "four score and seven years ago", "how many apples can you eat", "to be or not to be the person"]


def _totals(df):
    return {r.word: r["count"] for r in df.collect()}


def test_cycling_sentences_word_totals(spark):
    rows = [(i, s, i // 3) for i, s in enumerate(CYCLE)]
    df = spark.createDataFrame(rows, "seq BIGINT, sentence STRING, batch_id BIGINT")
    first = _totals(count_words(df.filter("batch_id = 0"), "sentence"))
    assert sum(first.values()) == 22 and len(first) == 18
    assert first["the"] == 4 and first["and"] == 2
    one = _totals(count_words(df, "sentence"))
    assert sum(one.values()) == 36 and len(one) == 28
    assert (one["the"], one["to"], one["and"], one["be"]) == (5, 3, 2, 2)
    three = df.select("sentence", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("cycle"))
    assert _totals(count_words(three, "sentence")) == {w: 3 * c for w, c in one.items()}


def test_lookup_sums_against_one_cycle(spark):
    df = spark.createDataFrame([(s,) for s in CYCLE], "sentence STRING")
    totals = count_words(df, "sentence")
    req = spark.createDataFrame([(0, "cat the dog jumped"), (1, "the the"), (2, "cat dog"), (3, "The"),
                                 (4, None), (5, "")], "request_id BIGINT, args STRING")
    got = {r.request_id: r["sum"] for r in lookup_sums(req, totals).collect()}
    assert got == {0: 6, 1: 10, 2: 0, 3: 0, 4: 0, 5: 0}


def test_running_count_per_occurrence(spark):
    pool = ["the cow jumped over the moon", "an apple a day keeps the doctor away",
            "four score and seven years ago", "snow white and the seven dwarfs", "i am at two with nature"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(pool)], "seq BIGINT, sentence STRING")
    occ = word_occurrences(df, "sentence", keep=["seq"], position=True)
    out = running_aggregate(occ, ["word"], ["seq", "position"], "seq", out_col="count", n_ranges=3)
    rows = out.collect()
    assert len(rows) == 32 and len({r.word for r in rows}) == 27
    the = sorted(r["count"] for r in rows if r.word == "the")
    assert the == [1, 2, 3, 4]
    assert sorted(r["count"] for r in rows if r.word == "seven") == [1, 2]


def test_running_aggregate_hot_key_matches_window(spark):
    from pyspark.sql import Window
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("k"),
        (F.col("id") * 7 % 5000).alias("o"), (F.col("id") % 11).alias("v"))
    w = Window.partitionBy("k").orderBy("o")
    exp = df.select("k", "o", F.count(F.lit(1)).over(w).alias("c"),
                    F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got_c = running_aggregate(df, ["k"], ["o"], "o", out_col="c", n_ranges=7)
    got_m = running_aggregate(df, ["k"], ["o"], "o", how="max", value_col="v", out_col="m",
                              inclusive=False, n_ranges=5)
    e = {(r.k, r.o): (r.c, r.m) for r in exp.collect()}
    got_w = running_aggregate(df.withColumn("o", F.col("o") + 10**9 * (F.col("k") == "hot").cast("long")),
                              ["k"], ["o"], "o", out_col="c", range_width=97)
    gw = {(r.k, r.o - (10**9 if r.k == "hot" else 0)): r.c for r in got_w.collect()}
    assert gw == {k: v[0] for k, v in e.items()}
    gc = {(r.k, r.o): r.c for r in got_c.collect()}
    gm = {(r.k, r.o): r.m for r in got_m.collect()}
    assert gc == {k: v[0] for k, v in e.items()}
    assert gm == {k: v[1] for k, v in e.items()}


def test_function_appends_and_projection(spark):
    df = spark.createDataFrame([(1, 2, 3), (4, 1, 6), (3, 0, 8)], "a INT, b INT, c INT")
    out = ro.each(df, ["b"], lambda b: F.when(b > 0, F.sequence(F.lit(0), b - 1)).otherwise(
        F.array().cast("array<int>")), ["d"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, 3, 0), (1, 2, 3, 1), (4, 1, 6, 0)]
    assert sorted(tuple(r) for r in ro.project(out, ["b", "d"]).collect()) == [(1, 0), (2, 0), (2, 1)]


def test_filter_sees_fields_in_selected_order(spark):
    df = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 4)], "a INT, b INT, c INT")
    out = ro.keep_where(df, ["b", "a"], lambda first, second: (first == 1) & (second == 2))
    assert [tuple(r) for r in out.collect()] == [(2, 1, 1)]


def test_partition_aggregate_with_empty_partition(spark):
    rows = [(0, "a", 1), (0, "b", 2), (1, "a", 3), (1, "c", 8), (2, "e", 1), (2, "d", 9), (2, "d", 10)]
    df = spark.createDataFrame(rows, "part INT, a STRING, b INT")
    parts = spark.createDataFrame([(p,) for p in range(4)], "part INT")
    out = agg.partition_aggregate(df, parts, ["part"], [agg.sum_or_zero("b").alias("sum"),
                                                        agg.count_rows().alias("count")],
                                  zeros={"sum": 0, "count": 0})
    assert sorted(tuple(r) for r in out.collect()) == [(0, 3, 2), (1, 11, 2), (2, 20, 3), (3, 0, 0)]
    whole = df.agg(agg.sum_or_zero("b").alias("s"), agg.count_rows().alias("n")).first()
    assert (whole.s, whole.n) == (34, 7)


def test_per_batch_join_never_crosses_batches(spark):
    left = spark.createDataFrame([(0, "k", 1, 2), (0, "m", 3, 4), (1, "k", 5, 6)],
                                 "batch_id BIGINT, key STRING, val1 INT, val2 INT")
    right = spark.createDataFrame([(0, "k", 7), (0, "k", 8), (1, "m", 9)], "batch_id BIGINT, x STRING, val1 INT")
    out = per_batch_join(left, right, "batch_id", ["key"], ["x"], ["batch_id", "key", "a", "b", "c"])
    assert out.columns == ["batch_id", "key", "a", "b", "c"]
    assert sorted(tuple(r) for r in out.collect()) == [(0, "k", 1, 2, 7), (0, "k", 1, 2, 8)]


def test_state_update_rules(spark):
    init = spark.createDataFrame([("wc", "k", 10, 7, 5)], "store STRING, field STRING, value BIGINT, prev BIGINT, txid BIGINT")
    ddl = "txid BIGINT, attempt INT, word STRING, delta BIGINT"
    cases = {"new txid": ([(6, 0, "k", 4)], (14, (14, 6), (14, 10, 6))),
             "same delta": ([(5, 1, "k", 3)], (13, (10, 5), (10, 7, 5))),
             "changed delta": ([(5, 1, "k", 4)], (14, (10, 5), (11, 7, 5))),
             "key missing": ([(5, 1, "other", 1)], (10, (10, 5), (7, 7, 5)))}
    for name, (deltas, (t5, t3, t4)) in cases.items():
        d = spark.createDataFrame(deltas, ddl)
        attempts = d.groupBy("txid").agg(F.max("attempt").alias("last_attempt"))
        nt = {r.field: r.value for r in hs.fold_nontransactional(init, d).collect()}
        tr = {r.field: (r.value, r.txid) for r in hs.fold_transactional(init, d).collect()}
        op = {r.field: (r.value, r.prev, r.txid) for r in hs.fold_opaque(init, d, attempts).collect()}
        assert (nt["k"], tr["k"], op["k"]) == (t5, t3, t4), name


def test_wide_column_upsert_and_read_back(spark):
    words = ["alpha", "beta", "gamma", "delta"]
    writes = spark.createDataFrame([(c * 4 + i, w, 1) for c in range(3) for i, w in enumerate(words)],
                                   "seq BIGINT, word STRING, count INT")
    empty = spark.createDataFrame([], "row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY")
    table = wc.upsert(empty, writes)
    assert table.count() == 8
    req = spark.createDataFrame([(w,) for w in words + ["unknown"]], "row_key STRING")
    got = sorted(tuple(r) for r in wc.lookup_cells(req, "row_key", table).collect())
    assert got == sorted((w, "count", 1) for w in words)


def test_topic_reformat_examples(spark):
    recs = spark.createDataFrame(
        [(None, b"hello", "text-in", 0, 0), (None, "你好".encode(), "text-in", 0, 1),
         (None, b"a\xffb", "text-in", 1, 0), (None, None, "text-in", 1, 1)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT")
    out = {(r.src_partition, r.src_offset): (r.topic, r.key, r.value) for r in tp.reformat(recs).collect()}
    assert out[(0, 0)] == ("text-out", None, "I'm hello !")
    assert out[(0, 1)][2] == "I'm 你好 !"
    assert out[(1, 0)][2] == "I'm a�b !"
    assert out[(1, 1)][2] == "I'm null !"


def test_bounded_retry_outcomes(spark):
    t = datetime.datetime(2026, 3, 1)
    msgs = spark.createDataFrame([(i, f"transfer_{i}", t) for i in range(6)],
                                 "msg_id BIGINT, payload STRING, enqueued_at TIMESTAMP")
    outcomes = [(0, 1, True), (1, 1, False), (1, 2, True), (2, 1, False), (2, 2, False),
                (3, 1, False), (4, 1, False), (4, 2, False), (4, 3, True), (4, 3, True), (9, 1, False)]
    att = spark.createDataFrame([(m, a, ok, None if ok else "boom", t + datetime.timedelta(seconds=a))
                                 for m, a, ok in outcomes],
                                "msg_id BIGINT, attempt INT, ok BOOLEAN, error STRING, reported_at TIMESTAMP")
    st = {r.msg_id: (r.status, r.attempts, r.failures) for r in dv.delivery_status(msgs, att).collect()}
    assert st == {0: ("delivered", 1, 0), 1: ("delivered", 2, 1), 2: ("dead", 2, 2), 3: ("pending", 1, 1),
                  4: ("dead", 2, 2), 5: ("pending", 0, 0)}
    dead = {r.msg_id: r.last_error for r in dv.dead_letters(msgs, att).collect()}
    assert dead == {2: "boom", 4: "boom"}
    due = {r.msg_id: r.due_at for r in dv.retry_schedule(msgs, att).collect()}
    assert due == {3: t + datetime.timedelta(seconds=2), 5: t}
    audit = {(r.msg_id, r.attempt, r.issue) for r in dv.attempt_audit(msgs, att).collect()}
    assert audit == {(4, 3, "after_settled"), (9, 1, "unknown_id")}


def test_merge_keeps_duplicates_and_first_names(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "seq BIGINT, sentence STRING")
    b = spark.createDataFrame([(5, "y")], "offset BIGINT, msg STRING")
    out = ro.merge(a, b)
    assert out.columns == ["seq", "sentence"] and out.count() == 3


def test_hash_sample_is_repeatable(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("w"))
    a = {r.w for r in ro.hash_sample(df, 0.1, 3, ["w"]).collect()}
    b = {r.w for r in ro.hash_sample(df.repartition(7), 0.1, 3, ["w"]).collect()}
    assert a == b and 1700 < len(a) < 2300


def test_salted_count(spark):
    df = spark.createDataFrame([("hot",)] * 500 + [("cold",)] * 3, "k STRING")
    assert {r.k: r["count"] for r in agg.salted_count(df, ["k"], salts=4).collect()} == {"hot": 500, "cold": 3}
