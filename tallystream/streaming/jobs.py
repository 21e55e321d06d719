"""Streaming word totals, running counts, hash-store folds and topic reformatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.operators.ordered import running_aggregate
from tallystream.operators.words import word_occurrences
from tallystream.sources import topic as tp
from tallystream.functions.text import decode_utf8
from tallystream.state import hash_store as hs
from tallystream.state.versions import VersionedTable

STATE_SCHEMA = "store STRING, field STRING, value BIGINT, prev BIGINT, txid BIGINT"


def _start(df_writer, checkpoint: str, available_now: bool, processing_time: str | None):
    w = df_writer.option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_state_fold(stream: DataFrame, rule: str, state_root: str, checkpoint: str,
                   initial_state: DataFrame | None = None, store: str = "wc",
                   text_col: str = "sentence", available_now: bool = True,
                   processing_time: str | None = None) -> StreamingQuery:
    """Fold each micro-batch of ``(txid, attempt, seq, sentence)`` rows into a hash store.

    State version 0 is the initial store; micro-batch ``b`` commits version
    ``b + 1`` as a complete table after reading the latest version below it.
    Each micro-batch must hold whole batch attempts (a stream cut on txid
    boundaries).  A micro-batch whose first txid precedes the last committed one is
    refused, so batches commit strictly in txid order; a micro-batch already
    committed (a replay after a failure) is skipped; a half-written version
    is never read.
    """
    spark = stream.sparkSession
    table = VersionedTable(spark, state_root)
    if not table.has(0):
        init = initial_state if initial_state is not None else spark.createDataFrame([], STATE_SCHEMA)
        table.commit(init.select("store", "field", "value", "prev", "txid"), 0, meta={})

    def fold(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if table.has(version):
            return
        rows = batch.select("txid", "attempt", "seq", text_col).persist()
        try:
            bounds = rows.agg(F.min("txid").alias("lo"), F.max("txid").alias("hi")).first()
            if bounds["lo"] is None:
                return
            prev_version = table.latest(before=version)
            last = table.meta(prev_version).get("last_txid")
            if last is not None and bounds["lo"] < last:
                raise ValueError(f"batch {batch_id} starts at txid {bounds['lo']} "
                                 f"after txid {last} was committed")
            state = table.read(prev_version)
            new_state = hs.fold_batches(state, rows, rule, store=store, text_col=text_col)
            table.commit(new_state, version, meta={"last_txid": int(bounds["hi"])})
        finally:
            rows.unpersist()

    return _start(stream.writeStream.foreachBatch(fold), checkpoint, available_now, processing_time)


def read_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The latest committed version of a folded store."""
    table = VersionedTable(spark, state_root)
    return table.read(table.latest())


def word_totals_from_state(spark: SparkSession, state_root: str, store: str = "wc") -> DataFrame:
    """Word totals from an opaque store folded from empty: the last attempt of each batch counts."""
    s = read_state(spark, state_root)
    return (s.filter((F.col("store") == store) & (F.col("value") > 0))
            .select(F.col("field").alias("word"), F.col("value").alias("count")))


def run_running_count(stream: DataFrame, root: str, checkpoint: str, text_col: str = "sentence",
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Per-occurrence running word counts over a stream of sentence batches.

    Saved per word: the total so far (versioned table ``totals``).  Each
    micro-batch numbers its occurrences in (txid, attempt, seq, position)
    order, adds the saved totals and writes the rows as version ``b`` of the
    ``out`` table, then commits the new totals.  A restart resumes from the
    last committed totals; a micro-batch run again rewrites nothing already
    committed, so no occurrence is skipped or counted twice.
    """
    spark = stream.sparkSession
    totals_t = VersionedTable(spark, f"{root}/totals")
    out_t = VersionedTable(spark, f"{root}/out")
    order = ["txid", "attempt", "seq"]

    def step(batch: DataFrame, batch_id: int) -> None:
        if totals_t.has(batch_id):
            return
        rows = batch.select(*order, text_col).persist()
        try:
            lo = rows.agg(F.min(F.struct(*order)).alias("lo"), F.max(F.struct(*order)).alias("hi")).first()
            if lo["lo"] is None:
                return
            prev = totals_t.latest(before=batch_id)
            meta = totals_t.meta(prev) if prev is not None else {}
            if meta.get("last") is not None and tuple(lo["lo"]) <= tuple(meta["last"]):
                raise ValueError(f"batch {batch_id} is not after the committed position {meta['last']}")
            totals = (totals_t.read(prev) if prev is not None
                      else spark.createDataFrame([], "word STRING, total BIGINT"))
            occ = word_occurrences(rows, text_col, keep=order, position=True).withColumn(
                "position", F.col("position").cast("int"))
            numbered = running_aggregate(occ, keys=["word"], order=[*order, "position"],
                                         range_col="txid", how="count", out_col="__local")
            out = (numbered.join(totals, "word", "left")
                   .select(*order, "position", "word",
                           (F.coalesce(F.col("total"), F.lit(0)) + F.col("__local")).alias("count")))
            if not out_t.has(batch_id):
                out_t.commit(out, batch_id)
            counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("__n"))
            new_totals = totals.join(counts, "word", "full_outer").select(
                "word", (F.coalesce("total", F.lit(0)) + F.coalesce("__n", F.lit(0))).alias("total"))
            totals_t.commit(new_totals, batch_id, meta={"last": list(lo["hi"])})
        finally:
            rows.unpersist()

    return _start(stream.writeStream.foreachBatch(step), checkpoint, available_now, processing_time)


def running_counts_output(spark: SparkSession, root: str) -> DataFrame:
    out = VersionedTable(spark, f"{root}/out").read_all()
    if out is None:
        return spark.createDataFrame([], "txid BIGINT, attempt INT, seq BIGINT, position INT, word STRING, count BIGINT")
    return out


def run_topic_word_totals(stream: DataFrame, checkpoint: str, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Word totals of a topic stream, each (topic, partition, offset) counted once.

    Spark's state store keeps the positions seen (de-duplication) and the
    per-word totals (aggregation); a micro-batch touches only the keys it
    sees.  Read the totals with :func:`totals_from_state`.
    """
    words = (stream.dropDuplicates(list(tp.RECORD_KEY))
             .select(F.explode(_split(decode_utf8("value"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return _start(words.writeStream.outputMode("update").format("noop"), checkpoint,
                  available_now, processing_time)


def _split(text):
    from tallystream.functions.text import split_words
    return split_words(text)


def run_topic_reformat(stream: DataFrame, out_path: str, checkpoint: str, in_topic: str = "text-in",
                       out_topic: str = "text-out", available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Reformat a topic continuously into a file sink (or, with a Kafka sink, a topic).

    Progress is in ``checkpoint``: a restart on the same folder resumes from
    the saved offsets.  Positions already reformatted are dropped (state
    store), and the file sink's own log makes a re-run batch replace, not
    repeat, its files.
    """
    out = tp.reformat(stream.filter(F.col("topic") == in_topic)
                      .dropDuplicates(list(tp.RECORD_KEY)), out_topic)
    return _start(out.writeStream.format("parquet").option("path", out_path), checkpoint,
                  available_now, processing_time)


def run_debug_tap(stream: DataFrame, key_col: str, value_col: str, fraction: float, seed: int,
                  checkpoint: str, available_now: bool = False,
                  processing_time: str | None = None) -> StreamingQuery:
    """Print a seeded sample of rows as ``key -> value`` lines on the console sink."""
    from tallystream.operators.rows import hash_sample, tap_lines
    lines = tap_lines(hash_sample(stream, fraction, seed, [key_col]), key_col, value_col)
    return _start(lines.writeStream.format("console").option("truncate", "false"),
                  checkpoint, available_now, processing_time)


def run_last_attempt_deltas(stream: DataFrame, deltas_root: str, checkpoint: str,
                            text_col: str = "sentence", available_now: bool = True,
                            processing_time: str | None = None) -> StreamingQuery:
    """Per micro-batch, the word counts of each batch's last attempt, as a delta table.

    Micro-batches must hold whole batches (all attempts of a txid), so a
    batch's contribution is final when it is written: a later attempt in the
    same micro-batch replaces an earlier one.  Each micro-batch publishes one
    complete version (a re-run batch is skipped), which
    :func:`run_delta_totals` folds into Spark's state store.
    """
    from tallystream.operators.words import count_words, latest_attempts
    spark = stream.sparkSession
    table = VersionedTable(spark, deltas_root)

    def step(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        rows = batch.select("txid", "attempt", text_col)
        table.commit(count_words(latest_attempts(rows), text_col), batch_id, publish=True)

    return _start(stream.writeStream.foreachBatch(step), checkpoint, available_now, processing_time)


DELTA_SCHEMA = "word STRING, count BIGINT"


def run_delta_totals(spark: SparkSession, deltas_root: str, checkpoint: str,
                     available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep running totals of a delta table in Spark's state store.

    A native streaming aggregation: each micro-batch reads and writes only
    the keys it touches (RocksDB when configured), and the totals are read
    with :func:`totals_from_state`.
    """
    deltas = (spark.readStream.schema(DELTA_SCHEMA).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").parquet(deltas_root))
    totals = deltas.groupBy("word").agg(F.sum("count").alias("count"))
    return _start(totals.writeStream.outputMode("update").format("noop"), checkpoint,
                  available_now, processing_time)


def totals_from_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Per-word totals held by the aggregation of a streaming query's state store.

    The aggregation operator is found through the checkpoint's state
    metadata; its value is the query's single total column.
    """
    from tallystream.session import path_exists
    if not path_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], DELTA_SCHEMA)
    ops = (spark.read.format("state-metadata").load(checkpoint)
           .filter(F.col("operatorName") == "stateStoreSave").select("operatorId").collect())
    op = ops[0]["operatorId"] if ops else 0
    st = spark.read.format("statestore").option("operatorId", op).load(checkpoint)
    value_field = st.schema["value"].dataType.fieldNames()[0]
    return st.select(F.col("key.word").alias("word"), F.col(f"value.`{value_field}`").cast("bigint").alias("count"))
