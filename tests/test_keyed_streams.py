"""Streams that keep keyed tables, against plain versions, in several cuts and with stops between them."""

import collections
import datetime
import os
import tempfile

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from brute import java_split
from tallystream.operators.user import Reducer
from tallystream.plans import hashes, keyed_streams, words
from tallystream.sources.tables import read_table
from tallystream.state import hash_store as hs
from tallystream.state.delta_table import DeltaTable
from tallystream.state.versions import VersionedTable
from tallystream.streaming import keyed
from tallystream.streaming.fan_out import run_fan_out

AT = datetime.datetime(2026, 3, 1)


def in_parts(spark, schema, parts, run):
    """Hand ``parts`` to a streaming job one micro-batch at a time; the job is stopped and started again after each."""
    root = tempfile.mkdtemp(prefix="run-")
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{root}/input")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/input")
        run(stream, f"{root}/progress").awaitTermination()
    return root


def new_table(spark, schema, keys):
    return DeltaTable(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "table"), schema, keys, fan_out=2)


@pytest.mark.parametrize("name", ["user_fold_state_stream", "expiring_word_totals_stream"])
@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_streams_equal_reference_sql(spark, data_root, name, table):
    folder, con = os.path.join(data_root, table), duckdb.connect()
    for t in ("cell_writes", "sentence_batches"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    got = [tuple(r) for r in getattr(keyed_streams, name)(spark, folder).collect()]
    expected = con.execute(getattr(keyed_streams, f"{name}_SQL".upper())).fetchall()
    assert collections.Counter(got) == collections.Counter(expected)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_joined_streams_equal_the_joined_tables(spark, data_root, table):
    folder = os.path.join(data_root, table)
    got = keyed_streams.per_batch_join_stream(spark, folder)
    expected = words.per_batch_join(spark, folder)
    assert got.columns == expected.columns
    assert collections.Counter(got.collect()) == collections.Counter(expected.collect())


def test_joined_streams_may_run_apart(spark):
    """One side brings a txid long before the other, and a batch is replayed after it was joined."""
    sentences = [[(1, 0, 1, "a b a"), (2, 0, 2, "b")], [(2, 1, 2, "c b"), (3, 0, 3, "a")], [(4, 0, 4, "d")]]
    writes = [[(1, 10, "a", 1)], [(1, 11, "a", None), (1, 12, None, 5)], [(2, 13, "b", 2), (3, 14, "x", 1), (4, 15, "d", 3)]]
    root, kinds = tempfile.mkdtemp(prefix="run-"), ("txid long, attempt int, seq long, sentence string", "txid long, seq long, word string, count int")
    last = new_table(spark, "txid BIGINT, attempt INT", ["txid"])
    for parts in zip(sentences, writes):
        for side, part, kind in zip("lr", parts, kinds):
            spark.createDataFrame(part, kind).coalesce(1).write.mode("append").parquet(f"{root}/{side}")
        left, right = (spark.readStream.schema(kind).parquet(f"{root}/{side}") for side, kind in zip("lr", kinds))
        keyed.run_last_attempts(left, last, f"{root}/attempts").awaitTermination()
        keyed.run_attempt_join(left, right, f"{root}/out", f"{root}/join").awaitTermination()
    got = keyed.joined_last_attempts(spark.read.schema(keyed.JOINED_SCHEMA).parquet(f"{root}/out"), last.read())
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (1, "a", 1, 0, 10, 1), (1, "a", 1, 2, 10, 1), (1, "a", 1, 0, 11, None), (1, "a", 1, 2, 11, None), (2, "b", 2, 1, 13, 2), (4, "d", 4, 0, 15, 3)]))


def test_a_users_reducer_goes_on_from_its_saved_result(spark):
    class Chain(Reducer):
        """Joins the parts of each key in order: a fold that can't be merged."""

        def init(self):
            return ("", 0)

        def reduce(self, state, row):
            return (state[0] + row["part"], state[1] + 1)
    table = new_table(spark, "k STRING, chain STRING, n INT", ["k"])
    parts = [[("a", 1, "x"), ("a", 2, "y"), (None, 3, "n")], [("a", 2, "y"), ("b", 4, "z")], [("a", 5, "w"), (None, 6, "m"), ("b", 4, "z")]]
    in_parts(spark, "k string, seq long, part string", parts, lambda stream, progress: keyed.run_user_fold(
        stream, table, Chain(), "chain STRING, n INT", progress, once_by=["seq"], order=["seq"]))
    assert {tuple(r) for r in table.read().collect()} == {("a", "xyw", 3), (None, "nm", 2), ("b", "z", 1)}


def test_latest_records(spark, data_root):
    folder = os.path.join(data_root, "odd")
    latest = {}
    for r in read_table(spark, folder, "topic_records").collect():
        if r.key is not None:
            row = (r.timestamp, r.topic, r.partition, r.offset, r.value)
            key = bytes(r.key).decode("utf-8", "replace")
            latest[key] = max(latest.get(key, row), row, key=lambda x: x[:4])
    got = {r.key: (r.timestamp, r.topic, r.partition, r.offset, r.value) for r in keyed_streams.latest_record_store_stream(spark, folder).collect()}
    assert got == {k: v for k, v in latest.items() if v[4] is not None}


def test_an_older_record_does_not_bring_a_deleted_key_back(spark):
    table = new_table(spark, keyed.LATEST_SCHEMA, ["key"])
    row = lambda key, offset, minute, value: (key, "t", 0, offset, AT + datetime.timedelta(minutes=minute), value)
    parts = [[row(b"a", 1, 5, b"1"), row(b"b", 2, 5, b"2"), row(None, 3, 9, b"3")], [row(b"a", 4, 6, None), row(b"b", 5, 4, b"old")], [row(b"a", 6, 5, b"late")]]
    in_parts(spark, "key binary, topic string, partition int, offset long, timestamp timestamp, value binary", parts,
             lambda stream, progress: keyed.run_latest_records(stream, table, progress))
    assert {(r.key, r.offset, r.value and bytes(r.value)) for r in table.read().collect()} == {("a", 4, None), ("b", 2, b"2")}


def test_expired_hours_leave_the_state(spark):
    """A batch is replayed in a later hour and in parts, and then time moves on."""
    table = new_table(spark, keyed.EXPIRING_SCHEMA, ["txid", "hour", "word"])
    row = lambda txid, attempt, hour, text: (txid, attempt, text, AT + datetime.timedelta(hours=hour))
    parts = [[row(1, 0, 0, "a b"), row(2, 0, 1, "a")], [row(2, 1, 2, "c")], [row(2, 1, 1, "c d"), row(3, 0, 1, None)], [row(4, 0, 6, "a")], [row(5, 0, 8, "z")]]
    expected = [{"a": 2, "b": 1}, {"a": 1, "b": 1, "c": 1}, {"a": 1, "b": 1, "c": 2, "d": 1}, {"a": 1, "c": 2, "d": 1}, {"a": 1, "z": 1}]
    in_parts(spark, "txid long, attempt int, sentence string, emitted_at timestamp", parts, lambda s, progress: keyed.run_expiring_totals(s, table, progress))
    first_hour = int(AT.replace(tzinfo=datetime.timezone.utc).timestamp()) // 3600
    for version, totals in zip(table.versions(), expected):
        newest = table.meta(version)["newest_hour"]
        assert table.read(version).where(F.col("hour") <= newest - 6).count() == 0
        counts = collections.Counter()
        for r in table.read(version).where("count > 0").collect():
            counts[r.word] += r["count"]
        assert counts == totals
    assert newest == first_hour + 8
    assert {r.word: r["count"] for r in keyed.expiring_totals(table).collect()} == expected[-1]


def test_history_grows_in_legs(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    whole = {tuple(r) for r in hashes.hash_state_versions(spark, folder).collect()}
    state, batches = (read_table(spark, folder, t) for t in ("hash_state", "sentence_batches"))
    history = new_table(spark, hs.VERSION_SCHEMA, ["field", "version"])
    history.commit(0, state.where("store = 'wc'").selectExpr("field", "0L version", "value", "txid"))
    middle = batches.selectExpr("percentile_disc(0.5) within group (order by txid)").first()[0]
    for version, leg in enumerate((F.col("txid") < middle, F.col("txid") >= middle), 1):
        hs.append_versions(history, hs.attempt_deltas(batches.where(leg)), version)
    assert {tuple(r) for r in history.read().collect()} == whole
    last = {f: (v, t) for f, _, v, t in sorted(whole)}
    totals = hashes.transactional_hash_totals(spark, folder).where("store = 'wc'").collect()
    assert last == {r.field: (r.value, r.txid) for r in totals}


def fan_out_rows(records):
    """What each distinct record gives to each output, by plain Python."""
    rows = set()
    for topic, partition, offset, value in records:
        at = (topic, partition, offset)
        try:
            text = value.decode()
        except (AttributeError, UnicodeDecodeError):
            rows.add(("quarantine", *at, 0, None))
            continue
        rows.add(("messages", *at, 0, f"I'm {text} !"))
        rows |= {("words", *at, i, w) for i, w in enumerate(java_split(text))}
    return rows


def test_fan_out_feeds_all_outputs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    records = {(r.topic, r.partition, r.offset, None if r.value is None else bytes(r.value)) for r in read_table(spark, folder, "topic_records").collect()}
    got = [tuple(r) for r in keyed_streams.topic_fan_out_stream(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == fan_out_rows(records)


def test_a_stop_between_two_outputs_loses_and_repeats_nothing(spark):
    root, stopped = tempfile.mkdtemp(prefix="run-"), []
    tables = {name: VersionedTable(spark, f"{root}/{name}") for name in "ab"}

    def fails_once(rows):
        if len(stopped) < 1:
            stopped.append(1)
            raise RuntimeError("stopped")
        return rows.select("offset")
    outputs = {"a": (tables["a"], lambda rows: rows.select("offset")), "b": (tables["b"], fails_once)}
    schema, row = "topic string, partition int, offset long", lambda *offsets: [("t", 0, i) for i in offsets]
    parts = [row(0, 1, 1), row(1, 2, 3), row(3)]
    for part in parts:
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{root}/input")
        stream = lambda: spark.readStream.schema(schema).parquet(f"{root}/input")
        try:
            run_fan_out(stream(), outputs, f"{root}/progress").awaitTermination()
        except StreamingQueryException:
            assert tables["a"].has(0) and not tables["b"].has(0)
            run_fan_out(stream(), outputs, f"{root}/progress").awaitTermination()
    assert stopped
    for table in tables.values():
        assert sorted(r.offset for r in table.read_all().collect()) == [0, 1, 2, 3]
