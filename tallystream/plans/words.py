"""Word counting jobs over sentences, documents and lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.text import word_count_of
from tallystream.operators.joins import lookup_sums, lookup_sums_as_of
from tallystream.operators.ordered import running_aggregate
from tallystream.operators.rows import hash_sample, tap_lines
from tallystream.operators.words import commit_times, count_words, latest_attempts, top_k, word_occurrences
from tallystream.session import scratch_path
from tallystream.sources.tables import read_table
from tallystream.state.delta_table import DeltaTable

# The word split in DuckDB SQL, used by the ``*_SQL`` statements below.
_WORDS = ("CASE WHEN {t} = '' THEN [''] WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] "
          "ELSE string_split(rtrim({t}, ' '), ' ') END")
_LATEST = ("(SELECT s.* FROM sentence_batches s JOIN (SELECT txid, max(attempt) AS attempt "
           "FROM sentence_batches GROUP BY txid) m USING (txid, attempt))")


def counted_sentences(spark: SparkSession, base: str) -> DataFrame:
    """Sentences of the last attempt of each batch: every batch counts once."""
    return latest_attempts(read_table(spark, base, "sentence_batches"))


def word_totals(spark: SparkSession, base: str) -> DataFrame:
    """Total occurrences of each word over the batched sentences, each batch once, kept in a keyed table that lookups can read."""
    table = DeltaTable(spark, scratch_path(spark, "word-totals"), "word STRING, count BIGINT", ["word"])
    table.commit(1, counted_words(spark, base))
    return table.read()


def counted_words(spark: SparkSession, base: str) -> DataFrame:
    """The totals of :func:`word_totals`, for jobs that need them once."""
    return count_words(counted_sentences(spark, base), "sentence")


WORD_TOTALS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_WORDS.format(t='sentence')}) AS word FROM {_LATEST}) w
GROUP BY word
"""


def document_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts over the documents table, split on single spaces."""
    return count_words(read_table(spark, base, "documents"), "text")


DOCUMENT_WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_WORDS.format(t='text')}) AS word FROM documents) w
GROUP BY word
"""


def top_words(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words of the batched sentences (ties by word)."""
    return top_k(counted_words(spark, base), k)


TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INTEGER AS rank, word, count
FROM ({WORD_TOTALS_SQL}) t
ORDER BY count DESC, word
LIMIT 100
"""


def word_lookup_sums(spark: SparkSession, base: str) -> DataFrame:
    """Each lookup request answered with the summed totals of its words (0 when none hit)."""
    return lookup_sums(read_table(spark, base, "lookup_requests"), counted_words(spark, base),
                       id_col="request_id", args_col="args")


WORD_LOOKUP_SUMS_SQL = f"""
SELECT r.request_id, coalesce(sum(t.count), 0)::BIGINT AS sum
FROM lookup_requests r
LEFT JOIN (SELECT request_id, unnest({_WORDS.format(t='args')}) AS word FROM lookup_requests) w
  ON w.request_id = r.request_id
LEFT JOIN ({WORD_TOTALS_SQL}) t ON t.word = w.word
GROUP BY r.request_id
"""


def request_time_lookup_sums(spark: SparkSession, base: str) -> DataFrame:
    """Each lookup request answered with the word totals as they stood when it came in, while batches were still being committed."""
    counted = latest_attempts(read_table(spark, base, "sentence_batches"))
    deltas = count_words(counted, "sentence", by=["txid"]).join(commit_times(counted), "txid")
    return lookup_sums_as_of(read_table(spark, base, "lookup_requests"), deltas)


REQUEST_TIME_LOOKUP_SUMS_SQL = f"""
WITH counted AS (SELECT * FROM sentence_batches SEMI JOIN (SELECT txid, max(attempt) AS attempt FROM sentence_batches GROUP BY txid) USING (txid, attempt)),
  committed AS (SELECT txid, max(max(emitted_at)) OVER (ORDER BY txid) AS committed_at FROM counted GROUP BY txid),
  added AS (SELECT word, committed_at, count(*) AS n
            FROM (SELECT txid, unnest({_WORDS.format(t='sentence')}) AS word FROM counted) JOIN committed USING (txid) GROUP BY ALL),
  asked AS (SELECT request_id, requested_at, unnest({_WORDS.format(t='args')}) AS word FROM lookup_requests)
SELECT r.request_id, coalesce(sum(d.n), 0)::BIGINT AS sum
FROM lookup_requests r LEFT JOIN asked a USING (request_id) LEFT JOIN added d ON d.word = a.word AND d.committed_at <= a.requested_at
GROUP BY r.request_id
"""


def benchmark_lookup_sums(spark: SparkSession, base: str) -> DataFrame:
    """Each benchmark text as a lookup request against the document word counts."""
    return lookup_sums(read_table(spark, base, "benchmark"), document_word_counts(spark, base),
                       id_col="item_id", args_col="text")


BENCHMARK_LOOKUP_SUMS_SQL = f"""
SELECT b.item_id, coalesce(sum(t.count), 0)::BIGINT AS sum
FROM (SELECT DISTINCT item_id FROM benchmark) b
LEFT JOIN (SELECT item_id, unnest({_WORDS.format(t='text')}) AS word FROM benchmark) w
  ON w.item_id = b.item_id
LEFT JOIN ({DOCUMENT_WORD_COUNTS_SQL}) t ON t.word = w.word
GROUP BY b.item_id
"""


def batch_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs in each emitted batch attempt."""
    return count_words(read_table(spark, base, "sentence_batches"), "sentence", by=["txid", "attempt"])


BATCH_WORD_COUNTS_SQL = f"""
SELECT txid, attempt, word, count(*)::BIGINT AS count
FROM (SELECT txid, attempt, unnest({_WORDS.format(t='sentence')}) AS word FROM sentence_batches) w
GROUP BY txid, attempt, word
"""


def expiring_word_totals(spark: SparkSession, base: str, hours: int = 6) -> DataFrame:
    """Word totals over the last ``hours`` of the stream; older counts have expired.

    The end of the stream is its latest emission time (a scalar subquery);
    rows emitted at or before end - hours do not count.
    """
    sb = read_table(spark, base, "sentence_batches")
    end = sb.select(F.max("emitted_at")).scalar()
    recent = counted_sentences(spark, base).filter(
        F.col("emitted_at") > end - F.expr(f"INTERVAL {int(hours)} HOURS"))
    return count_words(recent, "sentence")


EXPIRING_WORD_TOTALS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_WORDS.format(t='sentence')}) AS word FROM {_LATEST} l
      WHERE l.emitted_at > (SELECT max(emitted_at) FROM sentence_batches) - INTERVAL 6 HOURS) w
GROUP BY word
"""


def sampled_tap(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A debug tap: a seeded sample of word totals printed as ``word -> count``."""
    return tap_lines(hash_sample(counted_words(spark, base), fraction, seed, ["word"]), "word", "count")


def chained_aggregates(spark: SparkSession, base: str) -> DataFrame:
    """Per batch, in one pass: sentences, words, longest sentence and empty sentences."""
    n = word_count_of("sentence")
    s = counted_sentences(spark, base).select("txid", n.alias("__n"))
    return s.groupBy("txid").agg(
        F.count(F.lit(1)).alias("sentences"),
        F.sum("__n").cast("bigint").alias("words"),
        F.max("__n").cast("int").alias("longest"),
        F.sum(F.when(F.col("__n") == 0, 1).otherwise(0)).cast("bigint").alias("empty"))


CHAINED_AGGREGATES_SQL = f"""
SELECT txid, count(*)::BIGINT AS sentences, sum(n)::BIGINT AS words, max(n)::INTEGER AS longest,
       sum(CASE WHEN n = 0 THEN 1 ELSE 0 END)::BIGINT AS empty
FROM (SELECT txid, coalesce(len({_WORDS.format(t='sentence')}), 0) AS n FROM {_LATEST}) s
GROUP BY txid
"""


def sentence_words(spark: SparkSession, base: str) -> DataFrame:
    """Every sentence row with each of its words and the word's position appended."""
    sb = read_table(spark, base, "sentence_batches")
    return word_occurrences(sb, "sentence", keep=sb.columns, position=True).select(
        "txid", "attempt", "seq", "sentence", "emitted_at",
        F.col("position").cast("int").alias("position"), "word")


SENTENCE_WORDS_SQL = f"""
SELECT txid, attempt, seq, sentence, emitted_at, (generate_subscripts(w, 1) - 1)::INTEGER AS position,
       unnest(w) AS word
FROM (SELECT *, {_WORDS.format(t='sentence')} AS w FROM sentence_batches) s
"""


def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Per occurrence, how many times its word has occurred so far, replays included.

    Order is (txid, attempt, seq, position).  The count is computed per txid
    range so a hot word is spread over many tasks (see ``operators.ordered``).
    """
    occ = word_occurrences(read_table(spark, base, "sentence_batches"), "sentence",
                           keep=["txid", "attempt", "seq"], position=True)
    occ = occ.withColumn("position", F.col("position").cast("int"))
    out = running_aggregate(occ, keys=["word"], order=["txid", "attempt", "seq", "position"],
                            range_col="txid", how="count", out_col="count")
    return out.select("txid", "attempt", "seq", "position", "word", "count")


RUNNING_WORD_COUNT_SQL = f"""
SELECT txid, attempt, seq, position, word,
       count(*) OVER (PARTITION BY word ORDER BY txid, attempt, seq, position
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS count
FROM (SELECT txid, attempt, seq, (generate_subscripts(w, 1) - 1)::INTEGER AS position, unnest(w) AS word
      FROM (SELECT *, {_WORDS.format(t='sentence')} AS w FROM sentence_batches) s) o
"""


def replay_divergence_audit(spark: SparkSession, base: str) -> DataFrame:
    """Replayed batches, and whether every replay repeated the batch exactly.

    Rows are unique per (txid, attempt, seq), so all attempts hold the same
    set of (seq, sentence) pairs exactly when each attempt's row count equals
    the number of distinct pairs over all attempts.
    """
    sb = read_table(spark, base, "sentence_batches")
    pairs = (sb.select("txid", "seq", "sentence").distinct()
             .groupBy("txid").agg(F.count(F.lit(1)).alias("__pairs")))
    per_attempt = sb.groupBy("txid", "attempt").agg(F.count(F.lit(1)).alias("__n"))
    per_txid = per_attempt.groupBy("txid").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("__n").alias("__min"), F.max("__n").alias("__max"),
        F.max(F.when(F.col("attempt") == 0, F.lit(1)).otherwise(F.lit(0))).alias("__has0"))
    j = per_txid.filter(F.col("attempts") > 1).join(pairs, "txid", "inner")
    identical = ((F.col("__has0") == 1) & (F.col("__min") == F.col("__pairs"))
                 & (F.col("__max") == F.col("__pairs")))
    return j.select("txid", F.col("attempts").cast("int").alias("attempts"), identical.alias("identical"))


REPLAY_DIVERGENCE_AUDIT_SQL = """
WITH a AS (SELECT txid, attempt, list(struct_pack(seq := seq, sentence := sentence) ORDER BY seq, sentence) AS rows_
           FROM sentence_batches GROUP BY txid, attempt),
     z AS (SELECT txid, rows_ AS rows0 FROM a WHERE attempt = 0)
SELECT a.txid, count(*)::INTEGER AS attempts,
       bool_and(z.rows0 IS NOT NULL AND a.rows_ IS NOT DISTINCT FROM z.rows0) AS identical
FROM a LEFT JOIN z USING (txid)
GROUP BY a.txid HAVING count(*) > 1
"""


def per_batch_join(spark: SparkSession, base: str) -> DataFrame:
    """Word occurrences joined with wide-column writes of the same batch only."""
    occ = word_occurrences(counted_sentences(spark, base), "sentence", keep=["txid", "seq"], position=True)
    writes = read_table(spark, base, "cell_writes").select(
        "txid", "word", F.col("seq").alias("write_seq"), "count")
    j = occ.join(writes, ["txid", "word"], "inner")
    return j.select("txid", "word", "seq", F.col("position").cast("int").alias("position"),
                    "write_seq", "count")


PER_BATCH_JOIN_SQL = f"""
SELECT o.txid, o.word, o.seq, o.position, c.seq AS write_seq, c.count
FROM (SELECT txid, seq, (generate_subscripts(w, 1) - 1)::INTEGER AS position, unnest(w) AS word
      FROM (SELECT *, {_WORDS.format(t='sentence')} AS w FROM {_LATEST} l) s) o
JOIN cell_writes c ON c.txid = o.txid AND c.word = o.word
"""
