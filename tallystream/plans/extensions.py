"""Jobs that run user code through the extension points, with small example user code.

The example classes show the shape of user code for each hook; the jobs run
them over the tables so the hooks are exercised at the size of the data.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import user
from tallystream.operators.words import latest_attempts
from tallystream.session import digest, full_path, scratch_path, table_bytes
from tallystream.sources.tables import read_table, table_path
from tallystream.state import kv_store
from tallystream.state.delta_table import DeltaTable
from tallystream.state.hash_store import attempt_deltas

BUCKET_BYTES = 8 << 20  # of a table handed to an updater, in one bucket


def java_split(text):
    """Python form of the single-space word split (trailing empty words dropped)."""
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


class BatchBufferingSplitter(user.RowProcessor):
    """Splits sentences into words but holds a batch's words back until the batch ends.

    Rows arrive ordered by (txid, attempt, seq); the words of the current
    batch attempt are released when the next one starts, and the last batch
    is released by ``cleanup``.
    """

    def prepare(self):
        self.batch, self.held = None, []

    def execute(self, row):
        key = (row["txid"], row["attempt"])
        released = []
        if key != self.batch:
            released, self.held, self.batch = self.held, [], key
        for pos, word in enumerate(java_split(row["sentence"])):
            self.held.append((row["txid"], row["attempt"], row["seq"], pos, word))
        return released

    def cleanup(self):
        held, self.held = self.held, []
        return held


def row_processor(spark: SparkSession, base: str) -> DataFrame:
    """Words of every sentence, emitted by per-row user code that holds each batch back."""
    sb = read_table(spark, base, "sentence_batches")
    return user.process_rows(sb, BatchBufferingSplitter,
                             "txid BIGINT, attempt INT, seq BIGINT, position INT, word STRING",
                             cluster_by=["txid"], order_by=["txid", "attempt", "seq"])


class RowsAndTotal(user.Combiner):
    """(rows, sum of non-null counts): init per row, add pairs, zero is (0, 0)."""

    def init(self, row):
        c = row["count"]
        return (1, 0 if c is None or c != c else int(c))

    def combine(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def zero(self):
        return (0, 0)


def user_combiner_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Rows and count total per batch of writes, through a user combiner."""
    w = read_table(spark, base, "cell_writes").select("txid", "count")
    return user.combine_by_key(w, ["txid"], RowsAndTotal(), "rows BIGINT, total BIGINT")


class SentenceStats(user.Reducer):
    """Sequential fold of a batch's sentences: count, words, longest and empty ones."""

    def init(self):
        return (0, 0, 0, 0)

    def reduce(self, state, row):
        n = len(java_split(row["sentence"]))
        return (state[0] + 1, state[1] + n, max(state[2], n), state[3] + (1 if n == 0 else 0))


def user_reducer_fold(spark: SparkSession, base: str) -> DataFrame:
    """Per batch (last attempt), a user reducer folds the sentences in seq order."""
    s = latest_attempts(read_table(spark, base, "sentence_batches")).select("txid", "seq", "sentence")
    return user.fold_by_key(s, ["txid"], ["seq"], SentenceStats(),
                            "sentences BIGINT, words BIGINT, longest INT, empty BIGINT")


class LongestSoFar(user.BatchAggregator):
    """Per batch attempt: emits a row whenever a sentence is longer than all before it,
    and a closing row with the batch's word total."""

    def init(self, batch, emit):
        return {"batch": batch, "longest": -1, "words": 0}

    def aggregate(self, state, row, emit):
        n = len(java_split(row["sentence"]))
        state["words"] += n
        if n > state["longest"]:
            state["longest"] = n
            emit((*state["batch"], "longest", row["seq"], n))
        return state

    def complete(self, state, emit):
        emit((*state["batch"], "total", None, state["words"]))


def user_batch_aggregator(spark: SparkSession, base: str) -> DataFrame:
    """Per emitted batch attempt, rows emitted by a stateful user aggregator."""
    sb = read_table(spark, base, "sentence_batches").select("txid", "attempt", "seq", "sentence")
    return user.aggregate_batches(sb, ["txid", "attempt"], ["seq"], LongestSoFar(),
                                  "txid BIGINT, attempt INT, kind STRING, seq BIGINT, words BIGINT")


def custom_source_stream(spark: SparkSession, base: str, rows_per_batch: int | None = None,
                         seed: int = 11) -> DataFrame:
    """Sentences fed by a user-written streaming source drawing from the phrase pool.

    The stream draws as many sentences as the batched sentence table holds,
    in micro-batches, into a file sink; the sink's rows are returned.
    """
    from tallystream.sources.custom import register
    register(spark)
    total = read_table(spark, base, "sentence_batches").count()
    per_batch = rows_per_batch or max(1, -(-total // 5))
    home = scratch_path(spark, "custom_source_stream", digest(os.path.abspath(base)))
    stream = (spark.readStream.format("phrase_pool_sentences")
              .option("pool_path", full_path(spark, table_path(base, "phrase_pool")))
              .option("position_path", full_path(spark, f"{home}/position"))
              .option("rows_per_batch", per_batch).option("total_rows", total).option("seed", seed)
              .load())
    q = (stream.writeStream.format("parquet").option("path", f"{home}/out")
         .option("checkpointLocation", f"{home}/checkpoint").trigger(processingTime="0 seconds").start())
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return spark.read.parquet(f"{home}/out")


class CellFileWriter(user.PartitionUpdater):
    """Reports each (batch, bucket) slice of cell writes, and writes the slices of its task to one Parquet file.

    Rows are written a group at a time, so the task holds only a few.  The file is named after the task's first
    slice, so a retried task (same slices, same order) writes the same file again.
    """

    SCHEMA = pa.schema([("txid", pa.int64()), ("bucket", pa.int32()), ("seq", pa.int64()), ("word", pa.string()), ("count", pa.int32())])
    GROUP_ROWS = 50_000

    def __init__(self, root: str):
        self.root, self.rows, self.writer = root, [], None

    def begin(self, batch, bucket):
        self.batch, self.bucket = batch, bucket
        if self.writer is None:
            folder = self.root[5:] if self.root.startswith("file:") else self.root
            fs, path = (pafs.LocalFileSystem(), folder) if folder != self.root else pafs.FileSystem.from_uri(self.root)
            fs.create_dir(path, recursive=True)
            self.writer = pq.ParquetWriter(f"{path}/slices-{bucket:05d}-{batch[0]}.parquet", self.SCHEMA, filesystem=fs)

    def update(self, rows):
        self.rows += [{"txid": self.batch[0], "bucket": self.bucket} | {n: r[n] for n in ("seq", "word", "count")} for r in rows]
        if len(self.rows) >= self.GROUP_ROWS:
            self._flush()
        return [(self.batch[0], self.bucket, len(rows), len({r["word"] for r in rows}))]

    def _flush(self):
        self.writer.write_table(pa.Table.from_pylist(self.rows, self.SCHEMA))
        self.rows = []

    def close(self):
        if self.writer is not None:
            self._flush()
            self.writer.close()
        return []


def partition_persist_writes(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Every (batch, bucket) slice of the cell writes handed to a user updater.

    The updater reports each slice (txid, bucket, rows written, distinct words) and writes its task's slices to a
    file store.  There are as many buckets as the table's size asks for, and the writes of a frequent word are dealt over all of them, batch by batch.
    """
    buckets = buckets or max(16, table_bytes(spark, table_path(base, "cell_writes")) // BUCKET_BYTES)
    root = full_path(spark, scratch_path(spark, "partition_persist_writes"))
    w = read_table(spark, base, "cell_writes").withColumn("bucket", F.pmod(F.xxhash64("txid", "word"), F.lit(buckets)).cast("int"))
    return user.partition_persist(w, ["txid"], "bucket", lambda: CellFileWriter(root), "txid BIGINT, bucket INT, rows BIGINT, words BIGINT")


def store_adapter_sync(spark: SparkSession, base: str) -> DataFrame:
    """Store ``wc`` loaded into a keyed store, then brought up to date with all batches by one bulk get and one bulk put.

    Returns the store's content afterwards as (store, field, value, txid).
    """
    table = DeltaTable(spark, scratch_path(spark, "store_adapter_sync"), kv_store.STORE_SCHEMA, ["key"])
    store = kv_store.TableStore(table)
    store.put(read_table(spark, base, "hash_state").where("store = 'wc'").select(F.col("field").alias("key"), "value", "txid"))
    kv_store.sync_transactional(kv_store.transactional_aggregates(attempt_deltas(read_table(spark, base, "sentence_batches"))), store)
    return table.read().select(F.lit("wc").alias("store"), F.col("key").alias("field"), "value", "txid")
