"""Streaming jobs run to completion over an archived table replayed as a stream.

Each job keeps its input replay, checkpoint and state under one stable folder
per (job, input) below the checkpoint root, so running it again resumes from
the saved progress instead of starting over.  The folder name carries the
state layout version and the identity (path, size, modification time) of the
input tables: new input or a new layout starts a new history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallystream.session import digest, path_identity, stable_path, table_bytes
from tallystream.sources.replay import stage_table_stream
from tallystream.sources.tables import read_table, table_path
from tallystream.streaming import jobs

# A replayed table is cut into this many micro-batches, each of as many files as its size asks for.
REPLAY_BATCHES = 4
REPLAY_FILE_BYTES = 64 << 20
# Layout of the saved state and replayed input; a change starts new folders.
STATE_LAYOUT = 3


def home_folder(spark: SparkSession, name: str, base: str, tables: tuple[str, ...]) -> str:
    ident = ";".join(f"{t}={path_identity(spark, table_path(base, t))}" for t in tables)
    key = digest(f"{os.path.abspath(base)}|{ident}|{REPLAY_BATCHES}")
    return stable_path(spark, "streams", f"layout-{STATE_LAYOUT}", name, key)


def files_per_batch(table_size: int) -> int:
    """Files of one micro-batch of a replayed table of ``table_size`` bytes."""
    return max(1, -(-table_size // (REPLAY_BATCHES * REPLAY_FILE_BYTES)))


def _replay(spark: SparkSession, base: str, table: str, order_cols: list[str], home: str, range_cols: list[str] | None = None) -> DataFrame:
    files = files_per_batch(table_bytes(spark, table_path(base, table)))
    return stage_table_stream(spark, read_table(spark, base, table), order_cols, files * REPLAY_BATCHES, f"{home}/input-{table}", files, range_cols)


def sentence_stream(spark: SparkSession, base: str, home: str) -> DataFrame:
    return _replay(spark, base, "sentence_batches", ["txid", "attempt", "seq"], home, ["txid"])


def topic_stream(spark: SparkSession, base: str, home: str) -> DataFrame:
    return _replay(spark, base, "topic_records", ["partition", "offset"], home)


def cell_write_stream(spark: SparkSession, base: str, home: str) -> DataFrame:
    return _replay(spark, base, "cell_writes", ["txid", "seq"], home, ["txid"])


def word_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word totals kept in Spark's state store by a stream over the batched sentences.

    The first stream turns each micro-batch into the counts of its batches'
    last attempts (a later attempt replaces an earlier one); the second sums
    those deltas in a native streaming aggregation, whose state is the
    keyed table of totals.
    """
    home = home_folder(spark, "word_totals_stream", base, ("sentence_batches",))
    q = jobs.run_last_attempt_deltas(sentence_stream(spark, base, home), f"{home}/deltas",
                                     f"{home}/checkpoint-deltas")
    q.awaitTermination()
    q = jobs.run_delta_totals(spark, f"{home}/deltas", f"{home}/checkpoint-totals")
    q.awaitTermination()
    return jobs.totals_from_state(spark, f"{home}/checkpoint-totals").filter("count > 0")


def running_word_count_stream(spark: SparkSession, base: str) -> DataFrame:
    """Per-occurrence running counts produced by a stream that saves per-word totals."""
    home = home_folder(spark, "running_word_count_stream", base, ("sentence_batches",))
    q = jobs.run_running_count(sentence_stream(spark, base, home), f"{home}/state",
                               f"{home}/checkpoint")
    q.awaitTermination()
    return jobs.running_counts_output(spark, f"{home}/state").select(
        "txid", "attempt", "seq", "position", "word", "count")


def topic_word_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word totals of the topic read as a stream from earliest, each record once.

    The totals are the state of the stream's aggregation, read back from the
    checkpoint.
    """
    home = home_folder(spark, "topic_word_totals_stream", base, ("topic_records",))
    q = jobs.run_topic_word_totals(topic_stream(spark, base, home), f"{home}/checkpoint")
    q.awaitTermination()
    return jobs.totals_from_state(spark, f"{home}/checkpoint")


def topic_reformat_stream(spark: SparkSession, base: str) -> DataFrame:
    """The reformat job run as a stream with saved progress; the file sink's rows."""
    home = home_folder(spark, "topic_reformat_stream", base, ("topic_records",))
    q = jobs.run_topic_reformat(topic_stream(spark, base, home), f"{home}/out", f"{home}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{home}/out").select("src_partition", "src_offset", "topic", "key", "value")


def transactional_hash_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """The transactional fold into the saved store run as a stream of batches."""
    home = home_folder(spark, "transactional_hash_totals_stream", base, ("sentence_batches", "hash_state"))
    q = jobs.run_state_fold(sentence_stream(spark, base, home), "transactional", f"{home}/state",
                            f"{home}/checkpoint", initial_state=read_table(spark, base, "hash_state"))
    q.awaitTermination()
    return jobs.read_state(spark, f"{home}/state").select("store", "field", "value", "txid")




def opaque_hash_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """The opaque fold into the saved store run as a stream of batches.

    Replays that differ from the first attempt still end with the last
    attempt's counts; equal to the table form of the opaque fold.
    """
    home = home_folder(spark, "opaque_hash_totals_stream", base, ("sentence_batches", "hash_state"))
    q = jobs.run_state_fold(sentence_stream(spark, base, home), "opaque", f"{home}/state",
                            f"{home}/checkpoint", initial_state=read_table(spark, base, "hash_state"))
    q.awaitTermination()
    return jobs.read_state(spark, f"{home}/state").select("store", "field", "value", "prev", "txid")


def word_lookup_sums_stream(spark: SparkSession, base: str) -> DataFrame:
    """Lookup requests answered from the totals a stream keeps in the state store.

    Runs (or resumes) the word totals stream, then sums each request's words
    against its state: the request path of the micro-batch word count.
    """
    from tallystream.operators.joins import lookup_sums
    totals = word_totals_stream(spark, base)
    return lookup_sums(read_table(spark, base, "lookup_requests"), totals)
