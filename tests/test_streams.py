"""Streaming jobs: a run stopped part way and restarted equals one uninterrupted run."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from tallystream.session import list_dir, set_mtime
from tallystream.sources.tables import read_table
from tallystream.state import hash_store as hs
from tallystream.streaming import jobs
from tallystream.plans import topics, words


def _stage(spark, df, path, range_col, order, n_files, start_index=0):
    """Write ``df`` into ``path`` as ordered files with increasing modification times."""
    tmp = tempfile.mkdtemp(prefix="run-", dir=os.path.dirname(path))
    (df.repartitionByRange(n_files, range_col).sortWithinPartitions(*order).write.mode("overwrite").parquet(tmp))
    files = sorted(f for f in list_dir(spark, tmp) if f.startswith("part-"))
    os.makedirs(path, exist_ok=True)
    base = int(time.time() * 1000)
    for i, name in enumerate(files):
        dst = os.path.join(path, f"part-{start_index + i:05d}.parquet")
        os.link(os.path.join(tmp, name), dst)
        set_mtime(spark, dst, base + 1000 * (start_index + i))
    return len(files)


def _legs(spark, table, range_col, order, split_value):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "input")
    first = table.filter(F.col(range_col) < split_value)
    second = table.filter(F.col(range_col) >= split_value)
    return root, src, first, second


def test_word_totals_stream_restart(spark, sf001):
    sb = read_table(spark, sf001, "sentence_batches")
    txids = sorted(r[0] for r in sb.select("txid").distinct().collect())
    root, src, first, second = _legs(spark, sb, "txid", ["txid", "attempt", "seq"], txids[len(txids) // 2])
    n = _stage(spark, first, src, "txid", ["txid", "attempt", "seq"], 3)
    stream = lambda: spark.readStream.schema(sb.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.run_state_fold(stream(), "opaque", f"{root}/state", f"{root}/ck").awaitTermination()
    _stage(spark, second, src, "txid", ["txid", "attempt", "seq"], 3, start_index=n)
    jobs.run_state_fold(stream(), "opaque", f"{root}/state", f"{root}/ck").awaitTermination()
    got = {r.word: r["count"] for r in jobs.word_totals_from_state(spark, f"{root}/state").collect()}
    assert got == {r.word: r["count"] for r in words.word_totals(spark, sf001).collect()}


def test_transactional_stream_equals_table_fold(spark, sf001):
    sb = read_table(spark, sf001, "sentence_batches")
    state = read_table(spark, sf001, "hash_state")
    root = tempfile.mkdtemp(prefix="run-")
    _stage(spark, sb, f"{root}/input", "txid", ["txid", "attempt", "seq"], 4)
    stream = spark.readStream.schema(sb.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/input")
    jobs.run_state_fold(stream, "transactional", f"{root}/state", f"{root}/ck",
                        initial_state=state).awaitTermination()
    got = {(r.store, r.field): (r.value, r.txid) for r in jobs.read_state(spark, f"{root}/state").collect()}
    exp = {(r.store, r.field): (r.value, r.txid) for r in hs.fold_batches(state, sb, "transactional").collect()}
    assert got == exp


def test_running_count_stream_restart(spark, sf001):
    sb = read_table(spark, sf001, "sentence_batches")
    txids = sorted(r[0] for r in sb.select("txid").distinct().collect())
    root, src, first, second = _legs(spark, sb, "txid", ["txid", "attempt", "seq"], txids[len(txids) // 3])
    n = _stage(spark, first, src, "txid", ["txid", "attempt", "seq"], 2)
    stream = lambda: spark.readStream.schema(sb.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.run_running_count(stream(), f"{root}/state", f"{root}/ck").awaitTermination()
    _stage(spark, second, src, "txid", ["txid", "attempt", "seq"], 3, start_index=n)
    jobs.run_running_count(stream(), f"{root}/state", f"{root}/ck").awaitTermination()
    got = {(r.txid, r.attempt, r.seq, r.position): (r.word, r["count"])
           for r in jobs.running_counts_output(spark, f"{root}/state").collect()}
    exp = {(r.txid, r.attempt, r.seq, r.position): (r.word, r["count"])
           for r in words.running_word_count(spark, sf001).collect()}
    assert got == exp


def test_topic_streams_restart(spark, sf001):
    tr = read_table(spark, sf001, "topic_records")
    root, src, first, second = _legs(spark, tr, "offset", ["partition", "offset"], 0)
    offsets = sorted(r[0] for r in tr.select("offset").collect())
    mid = offsets[len(offsets) // 2]
    first, second = tr.filter(F.col("offset") < mid), tr.filter(F.col("offset") >= mid)
    n = _stage(spark, first, src, "offset", ["partition", "offset"], 2)
    stream = lambda: spark.readStream.schema(tr.schema).option("maxFilesPerTrigger", 1).parquet(src)
    jobs.run_topic_word_totals(stream(), f"{root}/ck1").awaitTermination()
    jobs.run_topic_reformat(stream(), f"{root}/out", f"{root}/ck2").awaitTermination()
    _stage(spark, second, src, "offset", ["partition", "offset"], 2, start_index=n)
    # the second leg also replays a slice of the first one: records arriving again count once
    _stage(spark, first.limit(50), src, "offset", ["partition", "offset"], 1, start_index=n + 10)
    jobs.run_topic_word_totals(stream(), f"{root}/ck1").awaitTermination()
    jobs.run_topic_reformat(stream(), f"{root}/out", f"{root}/ck2").awaitTermination()
    totals = {r.word: r["count"] for r in jobs.totals_from_state(spark, f"{root}/ck1").collect()}
    assert totals == {r.word: r["count"] for r in topics.topic_word_totals(spark, sf001).collect()}
    out = spark.read.parquet(f"{root}/out").collect()
    exp = {(r.src_partition, r.src_offset): r.value for r in topics.topic_reformat(spark, sf001).collect()}
    assert {(r.src_partition, r.src_offset): r.value for r in out} == exp
    assert len(out) == len(exp)


def test_batch_rerun_after_lost_commit_is_not_applied_twice(spark, sf001):
    """A crash after the state version is written but before Spark records the
    batch as committed makes Spark run the batch again; the store must not change."""
    sb = read_table(spark, sf001, "sentence_batches")
    state = read_table(spark, sf001, "hash_state")
    root = tempfile.mkdtemp(prefix="run-")
    _stage(spark, sb, f"{root}/input", "txid", ["txid", "attempt", "seq"], 3)
    stream = lambda: spark.readStream.schema(sb.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/input")
    jobs.run_state_fold(stream(), "nontransactional", f"{root}/state", f"{root}/ck",
                        initial_state=state).awaitTermination()
    before = {(r.store, r.field): r.value for r in jobs.read_state(spark, f"{root}/state").collect()}
    commits = sorted(f for f in os.listdir(f"{root}/ck/commits") if f.isdigit())
    os.remove(f"{root}/ck/commits/{commits[-1]}")
    crc = f"{root}/ck/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    jobs.run_state_fold(stream(), "nontransactional", f"{root}/state", f"{root}/ck",
                        initial_state=state).awaitTermination()
    after = {(r.store, r.field): r.value for r in jobs.read_state(spark, f"{root}/state").collect()}
    assert after == before
    exp = {(r.store, r.field): r.value for r in hs.fold_batches(state, sb, "nontransactional").collect()}
    assert after == exp


def test_state_store_totals_restart(spark, sf001):
    """Deltas stream plus native aggregation: two legs equal the table job."""
    sb = read_table(spark, sf001, "sentence_batches")
    txids = sorted(r[0] for r in sb.select("txid").distinct().collect())
    root, src, first, second = _legs(spark, sb, "txid", ["txid", "attempt", "seq"], txids[len(txids) // 2])
    n = _stage(spark, first, src, "txid", ["txid", "attempt", "seq"], 2)
    stream = lambda: spark.readStream.schema(sb.schema).option("maxFilesPerTrigger", 1).parquet(src)

    def run():
        jobs.run_last_attempt_deltas(stream(), f"{root}/deltas", f"{root}/ck1").awaitTermination()
        jobs.run_delta_totals(spark, f"{root}/deltas", f"{root}/ck2").awaitTermination()

    run()
    from tallystream.operators.words import count_words, latest_attempts
    mid = {r.word: r["count"] for r in jobs.totals_from_state(spark, f"{root}/ck2").collect() if r["count"] > 0}
    assert mid == {r.word: r["count"] for r in count_words(latest_attempts(first), "sentence").collect()}
    _stage(spark, second, src, "txid", ["txid", "attempt", "seq"], 2, start_index=n)
    run()
    got = {r.word: r["count"] for r in jobs.totals_from_state(spark, f"{root}/ck2").collect() if r["count"] > 0}
    assert got == {r.word: r["count"] for r in words.word_totals(spark, sf001).collect()}


def test_state_store_fold_matches_table_fold_across_restart(spark):
    """Hash-store folds kept per key in the state store equal the table fold,
    with an initial store, replays that differ, a restart in the middle, and
    keys whose stored txid is replayed without any attempt holding them."""
    from tallystream.streaming import native_fold as nf
    init = spark.createDataFrame(
        [("wc", "a", 10, 7, 5), ("wc", "b", 3, None, 2), ("wc", "gone", 4, 1, 2), ("wc-test", "a", 1, None, 1)],
        "store STRING, field STRING, value BIGINT, prev BIGINT, txid BIGINT")
    rows = [(2, 0, 0, "a b gone"), (2, 1, 1, "a b"), (3, 0, 2, "b  c"), (3, 0, 3, None), (5, 0, 4, "a a"),
            (6, 0, 5, ""), (6, 1, 6, "c c d"), (6, 2, 7, "d")]
    batches = spark.createDataFrame(rows, "txid BIGINT, attempt INT, seq BIGINT, sentence STRING")
    for rule in ("opaque", "transactional"):
        root = tempfile.mkdtemp(prefix="run-")
        src = f"{root}/input"
        n = _stage(spark, batches.filter("txid <= 3"), src, "txid", ["txid", "attempt", "seq"], 2)
        stream = lambda: spark.readStream.schema(batches.schema).option("maxFilesPerTrigger", 1).parquet(src)

        def run():
            nf.run_group_deltas(stream(), rule, f"{root}/groups", f"{root}/ck1", initial_state=init).awaitTermination()
            nf.run_key_fold(spark, rule, f"{root}/groups", f"{root}/ck2", initial_state=init).awaitTermination()

        run()
        _stage(spark, batches.filter("txid > 3"), src, "txid", ["txid", "attempt", "seq"], 2, start_index=n)
        run()
        got = {(r.store, r.field): (r.value, r.prev, r.txid) for r in nf.store_from_state(spark, f"{root}/ck2", init).collect()}
        exp = {(r.store, r.field): (r.value, r.prev, r.txid) for r in hs.fold_batches(init, batches, rule).collect()}
        if rule == "transactional":
            got = {k: (v[0], v[2]) for k, v in got.items()}
            exp = {k: (v[0], v[2]) for k, v in exp.items()}
        assert got == exp, rule


def test_debug_tap_stream_runs(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    root = tempfile.mkdtemp(prefix="run-")
    totals = words.word_totals(spark, base)
    totals.write.parquet(f"{root}/totals")
    stream = spark.readStream.schema(totals.schema).parquet(f"{root}/totals")
    q = jobs.run_debug_tap(stream, "word", "count", 0.5, 3, f"{root}/ck", available_now=True)
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == totals.count()


def test_random_sentence_stream_equals_table_draws(spark, sf001):
    import time as _time
    from tallystream.sources.generator import random_sentence_stream, random_sentences
    pool = read_table(spark, sf001, "phrase_pool")
    root = tempfile.mkdtemp(prefix="run-")
    s = random_sentence_stream(spark, pool, rows_per_batch=500, seed=9, partitions=3)
    q = (s.writeStream.format("parquet").option("path", f"{root}/out")
         .option("checkpointLocation", f"{root}/ck").trigger(processingTime="0 seconds").start())
    deadline = _time.time() + 120
    while (q.lastProgress is None or q.lastProgress["batchId"] < 2) and _time.time() < deadline:
        _time.sleep(0.2)
    q.stop()
    got = {r.seq: (r.phrase_id, r.sentence) for r in spark.read.parquet(f"{root}/out").collect()}
    assert len(got) >= 1000 and sorted(got) == list(range(len(got)))
    exp = {r.seq: (r.phrase_id, r.sentence) for r in random_sentences(spark, pool, len(got), 9).collect()}
    assert got == exp



def test_lookups_from_stream_state(spark, sf001):
    from tallystream.plans import streams
    got = {r.request_id: r["sum"] for r in streams.word_lookup_sums_stream(spark, sf001).collect()}
    assert got == {r.request_id: r["sum"] for r in words.word_lookup_sums(spark, sf001).collect()}
