"""Streams that keep keyed tables: user-written folds, latest records and totals that expire.

Every job turns a micro-batch into the new rows of the keys it touches, from the batch and their
rows so far.  See :func:`tallystream.state.delta_table.run_keyed_changes` for what makes that exactly-once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystream.functions.text import decode_utf8
from tallystream.operators.partitioning import by_key, tasks_for_text
from tallystream.operators.user import Combiner, Reducer, combine_by_key, fold_by_key
from tallystream.operators.words import word_occurrences
from tallystream.state.delta_table import DeltaTable, run_keyed_changes

HOUR_US = 3_600_000_000
EXPIRING_SCHEMA = "txid BIGINT, hour BIGINT, word STRING, attempt INT, count BIGINT"
JOINED_SCHEMA = "txid BIGINT, word STRING, attempt INT, seq BIGINT, position INT, write_seq BIGINT, count INT"
LATEST_SCHEMA = "key STRING, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"


class _Merging(Combiner):
    """A user's combiner applied to values that are already combined."""

    def __init__(self, combiner: Combiner, names: list[str]):
        self.combiner, self.names = combiner, names

    def init(self, row: dict):
        return tuple(row[n] for n in self.names)

    def combine(self, a, b):
        return self.combiner.combine(a, b)

    def zero(self):
        return self.combiner.zero()


class _Resuming(Reducer):
    """A user's reducer that starts from the saved result, which comes as the first row."""

    def __init__(self, reducer: Reducer, names: list[str]):
        self.reducer, self.names = reducer, names

    def init(self):
        return self.reducer.init()

    def reduce(self, state, row: dict):
        return tuple(row[f"_saved_{n}"] for n in self.names) if row["_saved"] else self.reducer.reduce(state, row)

    def result(self, state):
        return self.reducer.result(state)


def run_user_fold(stream: DataFrame, table: DeltaTable, code: Combiner | Reducer, fields: str, checkpoint: str,
                  once_by: Sequence[str], order: Sequence[str] = ()) -> StreamingQuery:
    """Keep the result of a user's combiner or reducer for each key of ``table``, over a whole stream.

    ``fields`` are the columns of the result, and ``table`` has them after its keys.  Rows equal in ``once_by`` are replays of one row and
    count once, however far apart they arrive.  A combiner's values are merged in any order.  A reducer sees the rows of a key one by one,
    within a micro-batch in ``order``; its saved result is the state from which it goes on.
    """
    names = StructType.fromDDL(fields).fieldNames()

    def changes(batch: DataFrame) -> DataFrame:
        saved = table.read(only=batch)
        if isinstance(code, Combiner):
            partial = combine_by_key(batch, table.keys, code, fields)
            return combine_by_key(partial.unionByName(saved), table.keys, _Merging(code, names), fields)
        own = batch.withColumn("_saved", F.lit(False))
        start = saved.select(*table.keys, *(F.col(n).alias(f"_saved_{n}") for n in names), F.lit(True).alias("_saved"))
        rows = own.unionByName(start, allowMissingColumns=True).withColumn("_place", F.when(F.col("_saved"), 0).otherwise(1))
        return fold_by_key(rows, table.keys, ["_place", *order], _Resuming(code, names), fields)
    return run_keyed_changes(stream.dropDuplicates(list(once_by)), table, changes, checkpoint)


def run_latest_records(stream: DataFrame, table: DeltaTable, checkpoint: str) -> StreamingQuery:
    """Keep the latest record of each key of a topic in ``table(LATEST_SCHEMA)``.

    Records are ordered by timestamp, then topic, partition and offset, in whatever order they arrive.  A latest record
    without a value deletes its key; its row stays, with a null value, so older records can't bring the key back.  Records without a key are left out.
    """
    age = F.struct("timestamp", "topic", "partition", "offset")

    def changes(batch: DataFrame) -> DataFrame:
        keyed = batch.where("key is not null").withColumn("key", decode_utf8("key")).select(*table.columns)
        newest = keyed.groupBy("key").agg(F.max_by(F.struct(*table.columns[1:]), age).alias("row")).select("key", "row.*")
        old = table.read(only=newest).select("key", age.alias("old"))
        return newest.join(old, "key", "left").where(F.col("old").isNull() | (age > F.col("old"))).drop("old")
    return run_keyed_changes(stream, table, changes, checkpoint)


def run_expiring_totals(stream: DataFrame, table: DeltaTable, checkpoint: str, hours: int = 6) -> StreamingQuery:
    """Word counts of the last ``hours`` clock hours of a stream of sentence batches, in ``table(EXPIRING_SCHEMA)``.

    Counts are kept for each batch and hour, so a later attempt of a batch can replace what an earlier one added, also in other hours
    and other micro-batches.  A row without a word notes the latest attempt of a batch.  When a later hour begins, the hours before the last ``hours`` leave the table.
    Batches come in order of txid and attempt.  :func:`expiring_totals` reads the totals.
    """
    def changes(batch: DataFrame) -> DataFrame:
        newest = newest_hour(batch)
        hour = F.floor(F.unix_micros("emitted_at") / HOUR_US).alias("hour")
        saved = table.read(only=batch.select("txid"))
        last = batch.select("txid", "attempt").union(saved.select("txid", "attempt")).groupBy("txid").agg(F.max("attempt").alias("last"))
        # Sentences and saved counts learn whether they count before words are cut and dealt out, so each word is moved once.
        counting = lambda count: F.when(F.col("attempt") == F.col("last"), count).otherwise(0).cast("bigint").alias("count")
        words = word_occurrences(batch.join(last, "txid").select("txid", hour, "last", counting(F.lit(1)), "sentence"), "sentence", keep=["txid", "hour", "last", "count"])
        notes = last.select("txid", F.lit(newest).cast("bigint").alias("hour"), "last", F.lit(0).cast("bigint").alias("count"), F.lit(None).cast("string").alias("word"))
        rows = words.unionByName(notes).unionByName(saved.join(last, "txid").select("txid", "hour", "last", counting(F.col("count")), "word"))
        return (by_key(rows, tasks_for_text(batch, "sentence"), ["txid", "word"])
                .groupBy("txid", "hour", "word").agg(F.max("last").alias("attempt"), F.sum("count").alias("count")))

    def newest_hour(batch: DataFrame) -> int | None:
        latest = batch.agg(F.max(F.floor(F.unix_micros("emitted_at") / HOUR_US))).first()[0]
        return max((h for h in (latest, table.meta().get("newest_hour")) if h is not None), default=None)

    def noted(batch: DataFrame) -> dict:
        newest = newest_hour(batch)
        return {"meta": {"newest_hour": newest}, "keep": "true" if newest is None else f"hour > {newest - hours}"}
    return run_keyed_changes(stream, table, changes, checkpoint, noted)


def expiring_totals(table: DeltaTable) -> DataFrame:
    """``(word, count)`` over the live hours."""
    return table.read().where("word is not null and count > 0").groupBy("word").agg(F.sum("count").alias("count"))


def run_attempt_join(sentences: DataFrame, writes: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Join the words of two streams batch by batch: ``(txid, word, attempt, seq, position, write_seq, count)``.

    Both streams come in order of txid, and either may run ahead.  The txid serves as event time, so Spark drops
    what it holds of a txid once both streams have passed it.  Words of replaced attempts are joined
    as well; :func:`joined_last_attempts` leaves them out.
    """
    timed = lambda df, name: df.withColumn(name, F.timestamp_seconds("txid")).withWatermark(name, "1 second")  # a txid may go on in the next micro-batch
    left = timed(word_occurrences(sentences, "sentence", keep=["txid", "attempt", "seq"], position=True), "left_time")
    right = timed(writes.where("word is not null").select("txid", F.col("word").alias("written"), F.col("seq").alias("write_seq"), "count"), "right_time").drop("txid")
    joined = left.join(right, F.expr("left_time = right_time and word = written"))
    out = joined.select("txid", "word", "attempt", "seq", F.col("position").cast("int").alias("position"), "write_seq", "count")
    return out.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def run_last_attempts(sentences: DataFrame, table: DeltaTable, checkpoint: str) -> StreamingQuery:
    """Keep the highest attempt of each batch in ``table(txid BIGINT, attempt INT)``."""
    def changes(batch: DataFrame) -> DataFrame:
        rows = batch.select("txid", "attempt")
        return rows.union(table.read(only=rows).select("txid", "attempt")).groupBy("txid").agg(F.max("attempt").alias("attempt"))
    return run_keyed_changes(sentences, table, changes, checkpoint)


def joined_last_attempts(joined: DataFrame, last_attempts: DataFrame) -> DataFrame:
    """The joined rows of each batch's highest attempt."""
    return joined.join(last_attempts, ["txid", "attempt"], "left_semi").drop("attempt")
