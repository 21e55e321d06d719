"""Audits of what was replayed, read again, skipped or lost, and of who produced how much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystream.functions.text import decode_utf8
from tallystream.operators.ordered import running_aggregate
from tallystream.operators.words import word_occurrences
from tallystream.plans.topics import records
from tallystream.plans.words import _WORDS
from tallystream.sources import topic as tp
from tallystream.sources.tables import read_table
from tallystream.state import hash_store as hs

OFFSET_BIN = 4096  # offsets that are matched with reading steps in one group


def exactly_once_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Words that replayed batches miscount under some guarantee, with their total under each.

    Attempts are compared with the last one of their batch while they are still sentences, so the counts stay where they were made.
    """
    batches = read_table(spark, base, "sentence_batches")
    deltas = hs.attempt_deltas(batches, last_attempts=hs.batch_attempts(batches))
    counting = F.when(F.col("is_last"), F.col("delta")).otherwise(0)
    per_batch = deltas.groupBy("word", "txid").agg(F.sum(counting).alias("exact"), F.min_by("delta", "attempt").alias("transactional"), F.sum("delta").alias("every"))
    totals = per_batch.groupBy("word").agg(F.sum("exact").alias("exact"), F.sum("transactional").alias("transactional"), F.sum("every").alias("non_transactional"))
    return totals.where("exact <> transactional or exact <> non_transactional")


EXACTLY_ONCE_COMPARISON_SQL = f"""
WITH w AS (SELECT txid, attempt, unnest({_WORDS.format(t='sentence')}) AS word FROM sentence_batches),
  d AS (SELECT word, txid, attempt, count(*) AS n FROM w GROUP BY ALL),
  b AS (SELECT word, txid, sum(CASE WHEN attempt = last THEN n ELSE 0 END) AS exact, arg_min(n, attempt) AS transactional, sum(n) AS every
        FROM d JOIN (SELECT txid, max(attempt) AS last FROM sentence_batches GROUP BY txid) USING (txid) GROUP BY word, txid)
SELECT word, sum(exact)::BIGINT AS exact, sum(transactional)::BIGINT AS transactional, sum(every)::BIGINT AS non_transactional
FROM b GROUP BY word HAVING sum(exact) <> sum(transactional) OR sum(exact) <> sum(every)
"""


def lost_sentence_audit(spark: SparkSession, base: str) -> DataFrame:
    """Sentences that replays lost, or left in several batches, with their last emission."""
    batches = read_table(spark, base, "sentence_batches")
    emitted = batches.groupBy("seq", "txid").agg(F.max("attempt").alias("attempt"), F.max_by("sentence", "attempt").alias("sentence"))
    emitted = emitted.join(hs.batch_attempts(batches), "txid")
    last = F.max_by(F.struct("txid", "attempt", "sentence"), "txid").alias("last")
    held = emitted.groupBy("seq").agg(F.count_if(F.col("attempt") == F.col("last_attempt")).alias("batches"), last)
    return held.where("batches <> 1").select("seq", F.when(F.col("batches") == 0, "lost").otherwise("repeated").alias("issue"), "batches", "last.*")


LOST_SENTENCE_AUDIT_SQL = """
WITH last AS (SELECT txid, max(attempt) AS attempt FROM sentence_batches GROUP BY txid),
  held AS (SELECT seq, count(DISTINCT txid) AS batches FROM sentence_batches JOIN last USING (txid, attempt) GROUP BY seq),
  emitted AS (SELECT * FROM sentence_batches QUALIFY row_number() OVER (PARTITION BY seq ORDER BY txid DESC, attempt DESC) = 1)
SELECT e.seq, CASE WHEN h.batches IS NULL THEN 'lost' ELSE 'repeated' END AS issue, coalesce(h.batches, 0)::BIGINT AS batches, e.txid, e.attempt, e.sentence
FROM emitted e LEFT JOIN held h USING (seq) WHERE h.batches IS DISTINCT FROM 1
"""


def producer_activity(spark: SparkSession, base: str) -> DataFrame:
    """Records, first and last time, longest silence and vocabulary of each producer.

    The record before each record is found in ranges of time, and words are counted per task first, so a producer with
    much of the data is spread over many tasks.
    """
    found = records(spark, base, ["key", "value", "timestamp"]).select(decode_utf8("key").alias("key"), "value", F.unix_micros("timestamp").alias("at"))
    before = running_aggregate(found.select("key", "at"), ["key"], ["at"], "at", how="max", value_col="at", out_col="before", inclusive=False)
    times = before.groupBy("key").agg(F.count("*").alias("records"), F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.col("at") - F.col("before")).alias("silence"))
    words = word_occurrences(found.select("key", decode_utf8("value").alias("text")), "text", keep=["key"]).distinct().groupBy("key").agg(F.count("*").alias("words"))
    # A union, since a join would lose the records without a key.
    both = times.unionByName(words, allowMissingColumns=True).groupBy("key").agg(*(F.max(c).alias(c) for c in ("records", "first", "last", "silence", "words")))
    return both.select("key", "records", F.timestamp_micros("first").alias("first_at"), F.timestamp_micros("last").alias("last_at"),
                       F.coalesce("silence", F.lit(0)).alias("longest_silence_us"), F.coalesce("words", F.lit(0)).alias("distinct_words"))


def group_read_audit(spark: SparkSession, base: str) -> DataFrame:
    """How often each consumer group read each record; more than once after its saved position went back.

    The steps between commits are cut where others begin or end, and meet the records in groups of neighbouring offsets.
    """
    place = ["group_id", "topic", "partition"]
    commits = read_table(spark, base, "consumer_offsets").select(*place, "committed_at", F.col("committed_offset").alias("end"))
    steps = commits.withColumn("start", F.lag("end").over(Window.partitionBy(*place).orderBy("committed_at", "end"))).where("start < end")
    edges = steps.select(*place, F.explode(F.array(F.struct(F.col("start").alias("start"), F.lit(1).alias("step")), F.struct(F.col("end").alias("start"), F.lit(-1).alias("step")))).alias("edge"))
    edges = edges.groupBy(*place, "edge.start").agg(F.sum("edge.step").alias("step"))
    order = Window.partitionBy(*place).orderBy("start")
    spans = edges.select(*place, "start", F.lead("start").over(order).alias("end"), F.sum("step").over(order).alias("reads")).where("reads > 0")
    bins = F.sequence(F.floor(F.col("start") / OFFSET_BIN), F.floor((F.col("end") - 1) / OFFSET_BIN))
    found = records(spark, base, []).withColumn("bin", F.floor(F.col("offset") / OFFSET_BIN))
    met = found.join(spans.withColumn("bin", F.explode(bins)), ["topic", "partition", "bin"]).where("offset >= start and offset < end")
    return met.select("group_id", "topic", "partition", "offset", "reads")


GROUP_READ_AUDIT_SQL = """
WITH steps AS (SELECT group_id, topic, partition, committed_offset AS b,
                      lag(committed_offset) OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset) AS a FROM consumer_offsets)
SELECT s.group_id, r.topic, r.partition, r."offset", count(*)::BIGINT AS reads
FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_records) r
JOIN steps s ON s.topic = r.topic AND s.partition = r.partition AND r."offset" >= s.a AND r."offset" < s.b
GROUP BY ALL
"""


def topic_replay_since(spark: SparkSession, base: str, hours: int = 24) -> DataFrame:
    """Every record from the first one on, in each partition, that is at most ``hours`` older than the newest of all."""
    found = read_table(spark, base, "topic_records")
    since = found.select(F.max("timestamp")).scalar() - F.make_dt_interval(hours=F.lit(hours))
    starts = found.where(F.col("timestamp") >= since).groupBy("topic", "partition").agg(F.min("offset").alias("start"))
    later = found.join(starts, ["topic", "partition"]).where("offset >= start")
    return tp.distinct_records(later, ["timestamp", "key", "value"], archive=found)


TOPIC_REPLAY_SINCE_SQL = """
SELECT DISTINCT r.topic, r.partition, r."offset", r."timestamp", r.key, r.value
FROM topic_records r JOIN (SELECT topic, partition, min("offset") AS start FROM topic_records
                           WHERE "timestamp" >= (SELECT max("timestamp") FROM topic_records) - INTERVAL 24 HOURS GROUP BY topic, partition) s USING (topic, partition)
WHERE r."offset" >= s.start
"""


def stale_backlog_skip(spark: SparkSession, base: str, most_behind: int = 1000) -> DataFrame:
    """Where each consumer group restarts if it gives up a backlog of over ``most_behind`` offsets, and how many records it skips.

    Records below a position are counted along the offsets of its partition, in ranges, so a long partition isn't one task.
    """
    found = records(spark, base, [])
    saved = tp.saved_positions(read_table(spark, base, "consumer_offsets")).withColumnRenamed("committed_offset", "saved_offset")
    placed = saved.join(tp.log_ranges(found), ["topic", "partition"], "left")
    kept = (F.col("saved_offset") > 0) & F.col("saved_offset").between(F.col("first"), F.col("end")) & (F.col("end") - F.col("saved_offset") <= most_behind)
    placed = placed.select("group_id", "topic", "partition", "saved_offset", F.when(kept, F.col("saved_offset")).otherwise(F.col("end")).alias("start_offset"))
    # Positions come before the record at the same offset, so they count what lies below them.
    asked = placed.select("topic", "partition", F.explode(F.array("saved_offset", "start_offset")).alias("offset")).where("offset is not null").distinct()
    both = asked.withColumn("is_record", F.lit(0).cast("bigint")).union(found.select("topic", "partition", "offset", F.lit(1).cast("bigint")))
    below = running_aggregate(both, ["topic", "partition"], ["offset", "is_record"], "offset", how="sum", value_col="is_record", out_col="below").where("is_record = 0")
    at = lambda name: below.select("topic", "partition", F.col("offset").alias(f"{name}_offset"), F.col("below").alias(f"{name}_below"))
    counted = placed.join(at("saved"), ["topic", "partition", "saved_offset"], "left").join(at("start"), ["topic", "partition", "start_offset"], "left")
    return counted.select("group_id", "topic", "partition", "saved_offset", "start_offset", F.greatest(F.col("start_below") - F.col("saved_below"), F.when(F.col("start_offset").isNotNull(), 0)).alias("skipped"))


STALE_BACKLOG_SKIP_SQL = """
WITH s AS (SELECT group_id, topic, partition, arg_max(committed_offset, struct_pack(a := committed_at, b := committed_offset)) AS saved
           FROM consumer_offsets GROUP BY group_id, topic, partition),
  r AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
  e AS (SELECT topic, partition, min("offset") AS first, max("offset") + 1 AS last FROM r GROUP BY topic, partition),
  p AS (SELECT s.*, CASE WHEN saved > 0 AND saved BETWEEN first AND last AND last - saved <= 1000 THEN saved ELSE last END AS start FROM s LEFT JOIN e USING (topic, partition))
SELECT p.group_id, p.topic, p.partition, p.saved AS saved_offset, p.start AS start_offset,
       CASE WHEN p.start IS NOT NULL THEN (SELECT count(*) FROM r WHERE r.topic = p.topic AND r.partition = p.partition AND r."offset" >= p.saved AND r."offset" < p.start) END AS skipped
FROM p
"""
