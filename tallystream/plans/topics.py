"""Jobs over the archived topic records and the saved consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.text import decode_utf8
from tallystream.operators.aggregate import partition_aggregate as _partition_aggregate
from tallystream.operators.rows import merge, project, tag_provenance
from tallystream.operators.words import count_words
from tallystream.sources import topic as tp
from tallystream.session import scratch_path
from tallystream.sources.tables import read_table
from tallystream.state.versions import written

_DISTINCT = "(SELECT DISTINCT ON (topic, partition, \"offset\") * FROM topic_records)"
_WORDS = ("CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
          "ELSE string_split(rtrim({t}, ' '), ' ') END")


def records(spark: SparkSession, base: str, cols=None) -> DataFrame:
    """Distinct records of the archive (a position held twice counts once)."""
    return tp.distinct_records(read_table(spark, base, "topic_records"), cols)


def topic_raw_decode(spark: SparkSession, base: str) -> DataFrame:
    """Each record's payload unchanged in one ``bytes`` field (the default decoder)."""
    return tp.raw_decode(records(spark, base, ["value"]))


def topic_string_decode(spark: SparkSession, base: str) -> DataFrame:
    """Each record's payload as UTF-8 text in ``msg``, invalid bytes replaced."""
    return tp.string_decode(records(spark, base, ["value"]))


def topic_key_value_decode(spark: SparkSession, base: str) -> DataFrame:
    """Key and payload of each record both decoded as UTF-8 text."""
    return tp.key_value_decode(records(spark, base, ["key", "value"]))


def topic_decode_with_position(spark: SparkSession, base: str) -> DataFrame:
    """Each payload as text with the topic, partition and offset it came from."""
    return tp.decode_with_position(records(spark, base, ["value"]))


def topic_multi_row_decode(spark: SparkSession, base: str) -> DataFrame:
    """Zero or more rows per record, one per non-empty line of its payload.

    Also writes how many rows each record gave, so records without any are known to be consumed.
    """
    found = records(spark, base, ["value"])
    written(tp.consumed_positions(found), "consumed-positions")
    return tp.multi_row_decode(found).withColumn("line_no", F.col("line_no").cast("int"))


def invalid_payload_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Status of every record's payload: ok text, tombstone or invalid UTF-8.

    Writes ok records onward as text, and quarantined ones with their raw bytes.
    """
    path = scratch_path(spark, "payload-routes")
    write_payload_routes(spark, base, path)
    rows = spark.read.schema("topic STRING, partition INT, offset BIGINT, status STRING, msg STRING").parquet(path)
    return rows.select("topic", "partition", "offset", "status", "msg")


def write_payload_routes(spark: SparkSession, base: str, out_dir: str) -> dict[str, str]:
    """Write ok records onward (as text) and quarantined ones with their raw bytes, in one pass."""
    ok = F.col("status") == "ok"
    st = tp.payload_status(records(spark, base, ["value"])).select(
        "topic", "partition", "offset", "status", "msg", F.when(~ok, F.col("value")).alias("value"), F.when(ok, "ok").otherwise("quarantine").alias("route"))
    st.write.partitionBy("route").parquet(out_dir)
    return {route: f"{out_dir}/route={route}" for route in ("ok", "quarantine")}


# No reference SQL for the payload jobs: DuckDB cannot decode blobs with
# invalid UTF-8 replaced, so the tests check them against Python instead.


def field_projection(spark: SparkSession, base: str) -> DataFrame:
    """Only topic, partition and offset of every record row, repeats included."""
    return project(read_table(spark, base, "topic_records"), ["topic", "partition", "offset"])


FIELD_PROJECTION_SQL = 'SELECT topic, partition, "offset" FROM topic_records'


def record_provenance(spark: SparkSession, base: str) -> DataFrame:
    """Each record tagged with its source component, stream and message id."""
    r = records(spark, base, [])
    return tag_provenance(r, "topic-source", "default", ["topic", "partition", "offset"])


RECORD_PROVENANCE_SQL = f"""
SELECT topic, partition, "offset", 'topic-source' AS component, 'default' AS stream,
       topic || '/' || partition || '/' || "offset" AS message_id
FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_records)
"""


def topic_duplicate_audit(spark: SparkSession, base: str) -> DataFrame:
    """Positions the archive holds more than once, with the number of copies."""
    return (read_table(spark, base, "topic_records").groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1))


TOPIC_DUPLICATE_AUDIT_SQL = """
SELECT topic, partition, "offset", count(*)::BIGINT AS copies
FROM topic_records GROUP BY topic, partition, "offset" HAVING count(*) > 1
"""


def late_record_report(spark: SparkSession, base: str) -> DataFrame:
    """Records stamped earlier than a record before them in the same partition."""
    return tp.late_records(records(spark, base, ["timestamp"]))


LATE_RECORD_REPORT_SQL = """
SELECT topic, partition, "offset", "timestamp", (epoch_us(prior) - epoch_us("timestamp"))::BIGINT AS lateness_us
FROM (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM topic_records))
WHERE "timestamp" < prior
"""


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """How far each group's saved position trails the end of each partition's log."""
    return tp.lag(read_table(spark, base, "consumer_offsets"),
                  read_table(spark, base, "topic_records").select("topic", "partition", "offset"))


_SAVED = """(SELECT group_id, topic, partition,
                    arg_max(committed_offset, struct_pack(a := committed_at, b := committed_offset)) AS saved
             FROM consumer_offsets GROUP BY group_id, topic, partition)"""

CONSUMER_LAG_SQL = f"""
SELECT s.group_id, s.topic, s.partition, s.saved AS committed_offset, e.log_end, e.log_end - s.saved AS lag
FROM {_SAVED} s
LEFT JOIN (SELECT topic, partition, max("offset") + 1 AS log_end FROM topic_records GROUP BY topic, partition) e
  USING (topic, partition)
"""


def topic_resume_positions(spark: SparkSession, base: str) -> DataFrame:
    """Where each group resumes after a restart, falling back to earliest when out of range."""
    return tp.resume_positions(read_table(spark, base, "consumer_offsets"),
                               read_table(spark, base, "topic_records").select("topic", "partition", "offset"))


TOPIC_RESUME_POSITIONS_SQL = f"""
SELECT s.group_id, s.topic, s.partition, s.saved AS saved_offset,
       CASE WHEN s.saved < r.first OR s.saved > r."end" THEN r.first
            WHEN r.first IS NOT NULL THEN s.saved END AS start_offset,
       (s.saved < r.first OR s.saved > r."end") AS out_of_range
FROM {_SAVED} s
LEFT JOIN (SELECT topic, partition, min("offset") AS first, max("offset") + 1 AS "end"
           FROM topic_records GROUP BY topic, partition) r USING (topic, partition)
"""


def topic_reformat(spark: SparkSession, base: str, out_topic: str = "text-out") -> DataFrame:
    """Input-topic records wrapped as ``I'm <text> !`` for the output topic."""
    r = records(spark, base, ["value"]).filter(F.col("topic") == "text-in")
    return tp.reformat(r, out_topic)


def topic_resume_reformat(spark: SparkSession, base: str) -> DataFrame:
    """After a restart, reformat only records at or after the group's resume position, and save the new positions."""
    paths = write_resume_reformat(spark, base, scratch_path(spark, "resume-reformat"))
    return spark.read.parquet(paths["output"])


def resumed_messages(spark: SparkSession, base: str, group_id: str = "reformat-app",
                     in_topic: str = "text-in", out_topic: str = "text-out") -> DataFrame:
    """The reformatted records at or after the group's resume position.

    A partition with no saved position starts at its first offset, i.e. all
    of it is read.  The start table has one row per partition and is
    broadcast after a size check.
    """
    offsets = read_table(spark, base, "consumer_offsets").filter(F.col("group_id") == group_id)
    all_recs = read_table(spark, base, "topic_records").filter(F.col("topic") == in_topic)
    starts = (tp.resume_positions(offsets, all_recs.select("topic", "partition", "offset"))
              .select("topic", "partition", F.col("start_offset").alias("__start")))
    r = tp.distinct_records(all_recs, ["value"])
    j = r.join(starts, ["topic", "partition"], "left")
    return tp.reformat(j.filter(F.col("__start").isNull() | (F.col("offset") >= F.col("__start"))), out_topic)


def write_resume_reformat(spark: SparkSession, base: str, out_dir: str,
                          group_id: str = "reformat-app") -> dict[str, str]:
    """Reformat from the resume positions, write the output, then the new saved positions.

    Positions are written after the output, so a failure in between re-sends
    records (at least once) rather than skipping them.
    """
    out = resumed_messages(spark, base, group_id=group_id)
    paths = {"output": f"{out_dir}/output", "positions": f"{out_dir}/positions"}
    out.write.parquet(paths["output"])
    done = spark.read.parquet(paths["output"]).select(
        F.lit("text-in").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"))
    tp.next_positions(done, group_id).write.parquet(paths["positions"])
    return paths


def offset_range_replay(spark: SparkSession, base: str, group_id: str = "word-totals") -> DataFrame:
    """Exactly the records between two saved positions of a group, payload unchanged."""
    archive = read_table(spark, base, "topic_records")
    inside = tp.offset_range_records(archive, read_table(spark, base, "consumer_offsets"), group_id)
    return tp.distinct_records(inside, ["value"], archive=archive).select("topic", "partition", "offset", "value")


OFFSET_RANGE_REPLAY_SQL = f"""
SELECT d.topic, d.partition, d."offset", d.value
FROM {_DISTINCT} d
JOIN (SELECT topic, partition, min(committed_offset) AS lo, max(committed_offset) AS hi
      FROM consumer_offsets WHERE group_id = 'word-totals' GROUP BY topic, partition) g
  ON g.topic = d.topic AND g.partition = d.partition AND d."offset" >= g.lo AND d."offset" < g.hi
"""


def producer_key_share(spark: SparkSession, base: str) -> DataFrame:
    """Share of records per producer key (null keys form one group), to size hot keys."""
    r = records(spark, base, ["key"])
    per_key = r.groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = per_key.select(F.sum("records")).scalar()
    return per_key.select(decode_utf8("key").alias("key"), "records",
                          (F.col("records") / total).cast("double").alias("share"))


def key_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word totals per producer key; the aggregate combines per task before it shuffles."""
    r = records(spark, base, ["key", "value"]).select(
        decode_utf8("key").alias("key"), decode_utf8("value").alias("__text"))
    return count_words(r, "__text", by=["key"])


def topic_word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Word totals over the decoded payloads of both topics, each record once."""
    r = records(spark, base, ["value"]).select(decode_utf8("value").alias("__text"))
    return count_words(r, "__text")


def partition_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Records and payload bytes per topic partition, zero for partitions with no records."""
    raw = read_table(spark, base, "topic_records")
    parts = (raw.select("topic", "partition")
             .unionByName(read_table(spark, base, "consumer_offsets").select("topic", "partition")))
    r = tp.distinct_records(raw.withColumn("bytes", F.octet_length("value")), ["bytes"])
    out = _partition_aggregate(
        r, parts, ["topic", "partition"],
        [F.count(F.lit(1)).alias("records"),
         F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")],
        zeros={"records": 0, "bytes": 0})
    return out.select("topic", "partition", "records", "bytes")


PARTITION_AGGREGATE_SQL = f"""
SELECT p.topic, p.partition, coalesce(a.records, 0)::BIGINT AS records, coalesce(a.bytes, 0)::BIGINT AS bytes
FROM (SELECT topic, partition FROM topic_records UNION SELECT topic, partition FROM consumer_offsets) p
LEFT JOIN (SELECT topic, partition, count(*) AS records, coalesce(sum(octet_length(value)), 0) AS bytes
           FROM {_DISTINCT} GROUP BY topic, partition) a USING (topic, partition)
"""


def merge_streams(spark: SparkSession, base: str) -> DataFrame:
    """Batched sentences and decoded topic payloads as one stream, duplicates kept."""
    first = read_table(spark, base, "sentence_batches").select("seq", "sentence")
    second = read_table(spark, base, "topic_records").select("offset", decode_utf8("value"))
    return merge(first, second)
