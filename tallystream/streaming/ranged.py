"""Topic totals in batches whose offset ranges are saved before they run.

Each batch has a txid, and a log says which offsets of which partitions belong to it.  The log is written first.  A batch that
fails after that is run again with exactly these offsets, however the stream is cut by then, and its
totals are stored together with its txid and the offsets they reach.  So what was counted follows from the stored
totals alone, and nothing is counted twice or left out, even if the stream's own progress is lost.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.functions.text import decode_utf8
from tallystream.operators.words import count_words
from tallystream.session import path_exists, read_small_file, rename_path, write_small_file
from tallystream.sources.topic import RECORD_KEY
from tallystream.state.delta_table import DeltaTable

STORE_SCHEMA = "field STRING, value BIGINT, txid BIGINT"
RANGE_SCHEMA = "topic STRING, partition INT, first BIGINT, end BIGINT"


class RangeLog:
    """The offset ranges of each batch: rows ``(topic, partition, first, end)`` under its txid; ``end`` is excluded."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def get(self, txid: int) -> list | None:
        path = f"{self.root}/{txid:020d}.json"
        return json.loads(read_small_file(self.spark, path)) if path_exists(self.spark, path) else None

    def save(self, txid: int, ranges: list) -> None:
        written = f"{self.root}/_{uuid.uuid4().hex}"
        write_small_file(self.spark, written, json.dumps(ranges))
        rename_path(self.spark, written, f"{self.root}/{txid:020d}.json")


def new_ranges(records: DataFrame, reached: list) -> list:
    """What ``records`` hold of each partition beyond the ranges already ``reached``; one small row per partition."""
    ends = {(topic, partition): end for topic, partition, _, end in reached}
    found = records.groupBy("topic", "partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    ranges = [[r.topic, r.partition, max(r.first, ends.get((r.topic, r.partition), r.first)), r.last + 1] for r in found]
    return sorted(r for r in ranges if r[2] < r[3])


def records_in_ranges(records: DataFrame, ranges: list) -> DataFrame:
    """The distinct records of these ranges; the outermost offsets also limit what is read from files."""
    wanted = records.sparkSession.createDataFrame(ranges, RANGE_SCHEMA)
    near = records.where(F.col("offset").between(min(r[2] for r in ranges), max(r[3] for r in ranges) - 1))
    inside = near.join(F.broadcast(wanted), ["topic", "partition"]).where("offset >= first and offset < end")
    return inside.select(*RECORD_KEY, "value").distinct()


def store_with_initial(spark: SparkSession, root: str, initial: DataFrame) -> DeltaTable:
    """The store of ``(field, value, txid)``; a new one starts from ``initial``, as the version of its largest txid."""
    store = DeltaTable(spark, root, STORE_SCHEMA, ["field"])
    if store.latest() is None:
        last = initial.agg(F.max("txid")).first()[0] or 0
        store.commit(last, initial, {"reached": []})
    return store


def run_ranged_word_totals(stream: DataFrame, archive: DataFrame, store: DeltaTable, log: RangeLog, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Add the words of a topic to ``store``, each record once.

    The stream tells how far each partition has come; ``archive`` reads the same records by offset (a table, or a
    batch read of the topic).  Offsets of a partition must arrive in ascending order.
    """
    def step(batch: DataFrame, _: int) -> None:
        while True:
            last = store.latest()
            reached, txid = store.meta(last)["reached"], last + 1
            ranges = log.get(txid)  # of a batch that failed
            if ranges is None:
                ranges = new_ranges(batch, reached)
                if not ranges:
                    return
                log.save(txid, ranges)
            text = records_in_ranges(archive, ranges).select(decode_utf8("value").alias("text"))
            counts = count_words(text, "text").withColumnRenamed("word", "field").persist()
            try:
                before = store.read(only=counts).select("field", "value")
                changed = counts.join(before, "field", "left").select(
                    "field", (F.coalesce("value", F.lit(0)) + F.col("count")).alias("value"), F.lit(txid).cast("bigint").alias("txid"))
                ends = {(r[0], r[1]): r for r in [*reached, *ranges]}
                store.commit(txid, changed, {"reached": sorted(ends.values())})
            finally:
                counts.unpersist()

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
