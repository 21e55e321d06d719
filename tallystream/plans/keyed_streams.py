"""Streams whose results are kept in keyed tables that grow by the changes of each batch.

Each job reads its tables as streams, keeps tables and progress in one folder for these inputs, and goes on from
there when it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.text import decode_utf8, is_utf8, split_words, wrap_message
from tallystream.operators.user import Combiner
from tallystream.plans.words import _LATEST, _WORDS
from tallystream.plans.streams import cell_write_stream, home_folder, sentence_stream, topic_stream
from tallystream.sources.tables import read_table
from tallystream.sources.topic import RECORD_KEY
from tallystream.state.delta_table import DeltaTable
from tallystream.state.versions import VersionedTable
from tallystream.streaming import keyed, ranged
from tallystream.streaming.fan_out import run_fan_out


def topic_hash_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """The words of both topics added to the saved store, in batches whose offset ranges are saved before they run."""
    home = home_folder(spark, "topic_hash_totals_stream", base, ("topic_records", "hash_state"))
    initial = read_table(spark, base, "hash_state").where("store = 'wc'").select("field", "value", "txid").distinct()
    store = ranged.store_with_initial(spark, f"{home}/store", initial)
    ranged.run_ranged_word_totals(topic_stream(spark, base, home), read_table(spark, base, "topic_records"), store,
                                  ranged.RangeLog(spark, f"{home}/ranges"), f"{home}/checkpoint").awaitTermination()
    return store.read()


class CountTotal(Combiner):
    """Adds the counts of writes; a missing count is nothing."""

    def init(self, row):
        return (row["count"] or 0,)

    def combine(self, a, b):
        return (a[0] + b[0],)

    def zero(self):
        return (0,)


def user_fold_state_stream(spark: SparkSession, base: str) -> DataFrame:
    """The total of each word's writes, kept over a stream by a user's combiner; a replayed write counts once."""
    home = home_folder(spark, "user_fold_state_stream", base, ("cell_writes",))
    table = DeltaTable(spark, f"{home}/totals", "word STRING, total BIGINT", ["word"])
    keyed.run_user_fold(cell_write_stream(spark, base, home), table, CountTotal(), "total BIGINT", f"{home}/checkpoint", once_by=["seq"]).awaitTermination()
    return table.read()


USER_FOLD_STATE_STREAM_SQL = """
SELECT word, coalesce(sum(count), 0)::BIGINT AS total FROM (SELECT seq, any_value(word) AS word, any_value(count) AS count FROM cell_writes GROUP BY seq) GROUP BY word
"""


def latest_record_store_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each producer's latest topic record, in a store to which every batch adds only what it changes."""
    home = home_folder(spark, "latest_record_store_stream", base, ("topic_records",))
    table = DeltaTable(spark, f"{home}/latest", keyed.LATEST_SCHEMA, ["key"])
    keyed.run_latest_records(topic_stream(spark, base, home), table, f"{home}/checkpoint").awaitTermination()
    return table.read().where("value is not null")


def expiring_word_totals_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word totals of the last six hours of the stream, in hourly counts that expire as emission time advances."""
    home = home_folder(spark, "expiring_word_totals_stream", base, ("sentence_batches",))
    table = DeltaTable(spark, f"{home}/hours", keyed.EXPIRING_SCHEMA, ["txid", "hour", "word"])
    keyed.run_expiring_totals(sentence_stream(spark, base, home), table, f"{home}/checkpoint", hours=6).awaitTermination()
    return keyed.expiring_totals(table)


EXPIRING_WORD_TOTALS_STREAM_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_WORDS.format(t='sentence')}) AS word FROM {_LATEST} l
      WHERE date_trunc('hour', emitted_at) > (SELECT date_trunc('hour', max(emitted_at)) FROM sentence_batches) - INTERVAL 6 HOURS)
GROUP BY word
"""


def per_batch_join_stream(spark: SparkSession, base: str) -> DataFrame:
    """Word occurrences joined with the wide-column writes of the same batch, both read as streams."""
    home = home_folder(spark, "per_batch_join_stream", base, ("sentence_batches", "cell_writes"))
    last = DeltaTable(spark, f"{home}/attempts", "txid BIGINT, attempt INT", ["txid"])
    sentences = sentence_stream(spark, base, home)
    keyed.run_last_attempts(sentences, last, f"{home}/checkpoint-attempts").awaitTermination()
    keyed.run_attempt_join(sentences, cell_write_stream(spark, base, home), f"{home}/joined", f"{home}/checkpoint-join").awaitTermination()
    joined = spark.read.schema(keyed.JOINED_SCHEMA).parquet(f"{home}/joined")
    return keyed.joined_last_attempts(joined, last.read())


def topic_fan_out_stream(spark: SparkSession, base: str) -> DataFrame:
    """One pass over the topics that feeds three tables: messages for the next topic, words, and quarantined records."""
    home = home_folder(spark, "topic_fan_out_stream", base, ("topic_records",))
    text, good = decode_utf8("value"), F.coalesce(is_utf8("value"), F.lit(False))
    outputs = {
        "messages": lambda rows: rows.where(good).select(*RECORD_KEY, F.lit(0).alias("position"), wrap_message(text).alias("text")),
        "words": lambda rows: rows.where(good).select(*RECORD_KEY, F.posexplode(split_words(text)).alias("position", "text")),
        "quarantine": lambda rows: rows.where(~good).select(*RECORD_KEY, F.lit(0).alias("position"), F.lit(None).cast("string").alias("text"), "value"),
    }
    tables = {name: VersionedTable(spark, f"{home}/{name}") for name in outputs}
    run_fan_out(topic_stream(spark, base, home), {name: (tables[name], make) for name, make in outputs.items()}, f"{home}/checkpoint").awaitTermination()
    written = [table.read_all().select(F.lit(name).alias("output"), *RECORD_KEY, "position", "text") for name, table in tables.items()]
    return written[0].union(written[1]).union(written[2])
