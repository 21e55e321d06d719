"""Archived topic records: decoding, de-duplication and reading positions.

A topic record has Spark's Kafka source schema: key and value bytes, topic,
partition, offset, timestamp and timestampType.  The same code runs on a
``readStream.format("kafka")`` frame and on an archive of records kept as a
table; :func:`kafka_stream` and :func:`write_topic` are the live ends.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


from tallystream.functions.text import decode_utf8, nonempty_lines, wrap_message
from tallystream.operators.partitioning import by_key, tasks_for_text

RECORD_KEY = ("topic", "partition", "offset")
# Offsets per range when running values are taken along a partition's log.
LATE_RANGE_OFFSETS = 1 << 16


def distinct_records(records: DataFrame, cols: Sequence[str] | None = None, archive: DataFrame | None = None) -> DataFrame:
    """One row per (topic, partition, offset): an archive may hold a record twice.

    Copies of a position always carry the same record, so any copy stands for
    it.  Only ``cols`` (plus the position) are kept.  Positions are dealt to as many tasks as the payloads of
    ``archive`` (by default ``records``) ask for, so what a task remembers doesn't grow with the archive.
    """
    kept = records.select(*dict.fromkeys([*RECORD_KEY, *(records.columns if cols is None else cols)]))
    return by_key(kept, tasks_for_text(records if archive is None else archive, "value"), RECORD_KEY).distinct()


# Decoders: each turns a record into the fields a consumer sees.

def raw_decode(records: DataFrame) -> DataFrame:
    """The payload unchanged, in a field named ``bytes``: the default decoder."""
    return records.select(F.col("value").alias("bytes"))


def string_decode(records: DataFrame, field: str = "msg") -> DataFrame:
    """The payload as UTF-8 text (invalid bytes become U+FFFD)."""
    return records.select(decode_utf8("value").alias(field))


def key_value_decode(records: DataFrame) -> DataFrame:
    """Key and payload both as UTF-8 text, with their position."""
    return records.select(*RECORD_KEY, decode_utf8("key").alias("key"),
                          decode_utf8("value").alias("value"))


def decode_with_position(records: DataFrame, field: str = "msg") -> DataFrame:
    """The payload as text, keeping topic, partition and offset."""
    return records.select(*RECORD_KEY, decode_utf8("value").alias(field))


def multi_row_decode(records: DataFrame) -> DataFrame:
    """Zero or more rows per record, one per non-empty line of the payload.

    A record that gives no rows is still consumed; :func:`consumed_positions`
    lists every position read, rows or not.
    """
    return records.select(*RECORD_KEY, F.posexplode(nonempty_lines(decode_utf8("value")))
                          .alias("line_no", "line"))


def consumed_positions(records: DataFrame) -> DataFrame:
    """Every position read with the number of rows its payload gave (0 allowed)."""
    n = F.coalesce(F.size(nonempty_lines(decode_utf8("value"))), F.lit(0))
    return records.select(*RECORD_KEY, n.alias("rows"))


def payload_status(records: DataFrame) -> DataFrame:
    """Classify payloads: ``tombstone`` (null), ``invalid_utf8`` or ``ok``; text only when ok."""
    v = F.col("value")
    status = (F.when(v.isNull(), F.lit("tombstone"))
              .when(~F.is_valid_utf8(v.cast("string")), F.lit("invalid_utf8"))
              .otherwise(F.lit("ok")))
    return (records.select(*RECORD_KEY, "value", status.alias("status"))
            .withColumn("msg", F.when(F.col("status") == "ok", F.col("value").cast("string"))))


def reformat(records: DataFrame, out_topic: str = "text-out") -> DataFrame:
    """Wrap each payload's text as ``I'm <text> !`` for the output topic, key null."""
    return records.select(F.col("partition").alias("src_partition"),
                          F.col("offset").alias("src_offset"),
                          F.lit(out_topic).alias("topic"),
                          F.lit(None).cast("string").alias("key"),
                          wrap_message(decode_utf8("value")).alias("value"))


# Saved positions.

def saved_positions(offsets: DataFrame) -> DataFrame:
    """Latest saved position per (group_id, topic, partition).

    Latest by ``committed_at``; equal times resolve to the larger offset.  A
    commit may be lower than an earlier one (a rewind): the latest still wins.
    """
    latest = F.max(F.struct("committed_at", "committed_offset"))
    return (offsets.groupBy("group_id", "topic", "partition")
            .agg(latest.getField("committed_offset").alias("saved_offset")))


def log_ranges(records: DataFrame) -> DataFrame:
    """Per partition: first retained offset and end (= largest offset + 1)."""
    return (records.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end")))


def resume_positions(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """Where each group resumes: its saved position, or earliest when out of range.

    A saved position equal to the end is in range (nothing new to read).  A
    partition absent from the log has no first or end, so nothing is decided.
    """
    saved = saved_positions(offsets)
    ranges = log_ranges(records)
    j = saved.join(ranges, ["topic", "partition"], "left")
    oor = (F.col("saved_offset") < F.col("first")) | (F.col("saved_offset") > F.col("end"))
    return j.select("group_id", "topic", "partition", "saved_offset",
                    F.when(oor, F.col("first")).otherwise(
                        F.when(F.col("first").isNotNull(), F.col("saved_offset"))).alias("start_offset"),
                    oor.alias("out_of_range"))


def lag(offsets: DataFrame, records: DataFrame) -> DataFrame:
    """How far each group's saved position trails the end of the log."""
    saved = saved_positions(offsets)
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    j = saved.join(ends, ["topic", "partition"], "left")
    return j.select("group_id", "topic", "partition",
                    F.col("saved_offset").alias("committed_offset"), "log_end",
                    (F.col("log_end") - F.col("saved_offset")).alias("lag"))


def next_positions(done: DataFrame, group_id: str, committed_at=None) -> DataFrame:
    """Positions to save after records are done: per partition, the next offset to read.

    ``done`` holds the processed records (``topic, partition, offset``).  The
    rows have the layout of the saved-positions table, so they can be
    appended to it.
    """
    at = F.current_timestamp() if committed_at is None else F.lit(committed_at).cast("timestamp")
    return (done.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("committed_offset"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition", "committed_offset",
                    at.alias("committed_at"), F.lit(None).cast("string").alias("metadata")))


def kafka_stream(spark: SparkSession, bootstrap: str, topic: str | None = None,
                 pattern: str | None = None, starting: str = "earliest",
                 **options: str) -> DataFrame:
    """A live topic as a stream, starting at ``earliest`` unless told otherwise.

    Saved progress lives in the query's checkpoint; a query restarted on the
    same checkpoint resumes there.  Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap)
              .option("startingOffsets", starting))
    reader = reader.option("subscribePattern", pattern) if pattern else reader.option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def write_topic(df: DataFrame, bootstrap: str, checkpoint: str, acks: str = "1"):
    """Produce ``topic, key, value`` rows to Kafka (at least once), leader acks by default."""
    return (df.selectExpr("topic", "CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap)
            .option("kafka.acks", acks)
            .option("checkpointLocation", checkpoint)
            .start())


def late_records(records: DataFrame) -> DataFrame:
    """Records whose timestamp is earlier than some record before them in the partition.

    ``prior`` is the running maximum timestamp over smaller offsets of the same
    (topic, partition).  The running maximum is taken per range of
    ``LATE_RANGE_OFFSETS`` consecutive offsets, so a partition holding a third
    of the log still spreads over many tasks.
    """
    from tallystream.operators.ordered import running_aggregate
    ts_us = F.unix_micros("timestamp")
    df = records.select(*RECORD_KEY, "timestamp", ts_us.alias("__ts"))
    with_prior = running_aggregate(df, keys=["topic", "partition"], order=["offset"],
                                   range_col="offset", value_col="__ts", how="max",
                                   out_col="__prior", inclusive=False,
                                   range_width=LATE_RANGE_OFFSETS)
    return (with_prior.filter(F.col("__ts") < F.col("__prior"))
            .select(*RECORD_KEY, "timestamp", (F.col("__prior") - F.col("__ts")).alias("lateness_us")))


def offset_range_records(records: DataFrame, offsets: DataFrame, group_id: str) -> DataFrame:
    """Records between the smallest and largest saved position of ``group_id`` per partition.

    The ranges table has one row per partition, so the planner can broadcast it.
    """
    ranges = (offsets.filter(F.col("group_id") == group_id)
              .groupBy("topic", "partition")
              .agg(F.min("committed_offset").alias("__lo"), F.max("committed_offset").alias("__hi")))
    j = records.join(ranges, ["topic", "partition"])
    return j.filter((F.col("offset") >= F.col("__lo")) & (F.col("offset") < F.col("__hi"))).drop("__lo", "__hi")


