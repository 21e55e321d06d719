"""User-code hooks: each example job equals the built-in job that computes the same thing."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from tallystream.operators import user
from tallystream.plans import cells, extensions, hashes, words


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_row_processor_emits_every_word(spark, base):
    cols = ["txid", "attempt", "seq", "position", "word"]
    assert _rows(extensions.row_processor(spark, base), cols) == _rows(words.sentence_words(spark, base), cols)


def test_combiner_equals_builtin(spark, base):
    cols = ["txid", "rows", "total"]
    assert _rows(extensions.user_combiner_aggregate(spark, base), cols) == _rows(cells.batch_totals(spark, base), cols)


def test_combiner_global_zero_for_empty_input(spark):
    df = spark.createDataFrame([], "count INT")
    out = user.combine_by_key(df, [], extensions.RowsAndTotal(), "rows BIGINT, total BIGINT").collect()
    assert [(r.rows, r.total) for r in out] == [(0, 0)]
    df2 = spark.createDataFrame([(1,), (None,), (5,)], "count INT")
    out2 = user.combine_by_key(df2, [], extensions.RowsAndTotal(), "rows BIGINT, total BIGINT").collect()
    assert [(r.rows, r.total) for r in out2] == [(3, 6)]


def test_reducer_equals_chained_aggregates(spark, base):
    cols = ["txid", "sentences", "words", "longest", "empty"]
    assert _rows(extensions.user_reducer_fold(spark, base), cols) == _rows(words.chained_aggregates(spark, base), cols)


def test_batch_aggregator(spark, base):
    rows = pq.read_table(os.path.join(base, "sentence_batches.parquet")).to_pylist()
    by = {}
    for r in sorted(rows, key=lambda r: (r["txid"], r["attempt"], r["seq"])):
        by.setdefault((r["txid"], r["attempt"]), []).append(r)
    exp = []
    for (t, a), rs in by.items():
        longest, total = -1, 0
        for r in rs:
            n = len(brute.java_split(r["sentence"]))
            total += n
            if n > longest:
                longest = n
                exp.append((t, a, "longest", r["seq"], n))
        exp.append((t, a, "total", None, total))
    got = [tuple(r) for r in extensions.user_batch_aggregator(spark, base).collect()]
    key = lambda x: (x[0], x[1], x[2], -1 if x[3] is None else x[3])
    assert sorted(got, key=key) == sorted(exp, key=key)


def test_store_adapter_equals_transactional_fold(spark, base):
    got = {(r.field): (r.value, r.txid) for r in extensions.store_adapter_sync(spark, base).collect()}
    exp = {r.field: (r.value, r.txid) for r in hashes.transactional_hash_totals(spark, base).collect()
           if r.store == "wc"}
    assert got == exp


def test_partition_persist_reports_every_row(spark, base):
    rows = pq.read_table(os.path.join(base, "cell_writes.parquet")).to_pylist()
    per_txid = Counter(r["txid"] for r in rows)
    got = Counter()
    for r in extensions.partition_persist_writes(spark, base).collect():
        got[r.txid] += r.rows
    assert got == per_txid


def test_custom_source_is_repeatable(spark, sf001):
    a = {r.seq: (r.phrase_id, r.sentence) for r in extensions.custom_source_stream(spark, sf001).collect()}
    b = {r.seq: (r.phrase_id, r.sentence) for r in extensions.custom_source_stream(spark, sf001, rows_per_batch=700).collect()}
    n = pq.read_table(os.path.join(sf001, "sentence_batches.parquet")).num_rows
    assert sorted(a) == list(range(n))
    assert a == b
    pool = {r["phrase_id"]: r["phrase"] for r in pq.read_table(os.path.join(sf001, "phrase_pool.parquet")).to_pylist()}
    assert all(pool[p] == s for p, s in a.values())
