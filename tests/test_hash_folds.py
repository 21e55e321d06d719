import os

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

import brute
from tallystream.plans import hashes
from tallystream.sources.tables import read_table
from tallystream.state import hash_store as hs

STATE_DDL = "store STRING, field STRING, value BIGINT, prev BIGINT, txid BIGINT"
BATCH_DDL = "txid BIGINT, attempt INT, seq BIGINT, sentence STRING"


def _expected(state_rows, batch_rows, rule):
    wc = {r[1]: [r[2], r[3], r[4]] for r in state_rows if r[0] == "wc"}
    out = brute.fold(wc, batch_rows, rule)
    rows = {("wc", k): v for k, v in out.items()}
    for r in state_rows:
        if r[0] != "wc":
            rows[(r[0], r[1])] = [r[2], r[3], r[4]]
    return rows


def _actual(df, rule):
    got = {}
    for r in df.collect():
        if rule == "nontransactional":
            got[(r["store"], r["field"])] = r["value"]
        elif rule == "transactional":
            got[(r["store"], r["field"])] = (r["value"], r["txid"])
        else:
            got[(r["store"], r["field"])] = (r["value"], r["prev"], r["txid"])
    return got


def _project(exp, rule):
    if rule == "nontransactional":
        return {k: v[0] for k, v in exp.items()}
    if rule == "transactional":
        return {k: (v[0], v[2]) for k, v in exp.items()}
    return {k: (v[0], v[1], v[2]) for k, v in exp.items()}


@pytest.mark.parametrize("rule", ["transactional", "opaque", "nontransactional"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fold_matches_sequential_application(spark, data_root, rule, folder):
    base = os.path.join(data_root, folder)
    state = read_table(spark, base, "hash_state")
    batches = read_table(spark, base, "sentence_batches")
    state_rows = [tuple(r) for r in state.select("store", "field", "value", "prev", "txid").collect()]
    batch_rows = [tuple(r) for r in batches.select("txid", "attempt", "seq", "sentence").collect()]
    got = _actual(hs.fold_batches(state, batches, rule), rule)
    exp = _project(_expected(state_rows, batch_rows, rule), rule)
    assert got == exp


def test_restart_equals_uninterrupted(spark, sf001):
    full = _actual(hashes.opaque_hash_totals(spark, sf001), "opaque")
    txids = [r[0] for r in read_table(spark, sf001, "sentence_batches").select("txid").distinct().collect()]
    for stop in (min(txids), sorted(txids)[len(txids) // 3], max(txids)):
        assert _actual(hashes.hash_totals_restart(spark, sf001, stop_txid=stop), "opaque") == full


words = st.sampled_from(["a", "b", "c", "", "the", "The"])
sentences = st.one_of(st.none(), st.lists(words, max_size=4).map(" ".join))


@st.composite
def histories(draw):
    n_tx = draw(st.integers(1, 5))
    txids = sorted(draw(st.sets(st.integers(1, 30), min_size=n_tx, max_size=n_tx)))
    rows, seq = [], 0
    for t in txids:
        for a in range(draw(st.integers(1, 3))):
            for _ in range(draw(st.integers(1, 3))):
                rows.append((t, a, seq, draw(sentences)))
                seq += 1
    init = []
    for w in draw(st.sets(st.sampled_from(["a", "b", "c", "the", "x"]), max_size=4)):
        t0 = draw(st.one_of(st.sampled_from(txids), st.integers(0, 31)))
        init.append(("wc", w, draw(st.integers(0, 20)), draw(st.one_of(st.none(), st.integers(0, 5))), t0))
    init.append(("wc-test", "a", 5, None, 1))
    return init, rows


@settings(max_examples=25, deadline=None)
@given(histories(), st.sampled_from(["transactional", "opaque", "nontransactional"]))
def test_fold_on_random_histories(spark, hist, rule):
    init, rows = hist
    state = spark.createDataFrame(init, STATE_DDL)
    batches = spark.createDataFrame(rows, BATCH_DDL)
    got = _actual(hs.fold_batches(state, batches, rule), rule)
    assert got == _project(_expected(init, rows, rule), rule)


@settings(max_examples=15, deadline=None)
@given(histories(), st.integers(0, 40))
def test_fold_composes_over_slices(spark, hist, cut):
    """Folding A then B equals folding A + B when A's txids precede B's."""
    init, rows = hist
    state = spark.createDataFrame(init, STATE_DDL)
    batches = spark.createDataFrame(rows, BATCH_DDL)
    one = _actual(hs.fold_batches(state, batches, "opaque"), "opaque")
    first = hs.fold_batches(state, batches.filter(F.col("txid") < cut), "opaque")
    two = _actual(hs.fold_batches(first, batches.filter(F.col("txid") >= cut), "opaque"), "opaque")
    assert one == two
