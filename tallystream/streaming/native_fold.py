"""Hash-store folds kept in Spark's state store, touching only the keys a batch changes.

Two streaming queries:

1. :func:`run_group_deltas` turns each micro-batch of sentence rows into one
   row per (word, txid): the word's delta under the update rule (first
   attempt holding the word for the transactional rule, last attempt of the
   txid for the opaque rule, all attempts for the non-transactional one).
   For the opaque rule it adds a "visit" row (delta 0, not touched) for each
   key of the initial store whose stored txid is replayed in the batch but
   which no attempt holds, since the rule restores those keys to ``prev``.
   Each micro-batch is published as one complete version.
2. :func:`run_key_fold` reads those rows as a stream and applies the rule
   per key with ``transformWithStateInPandas``: the state of a key is
   ``(value, prev, txid)``, loaded from the initial store, and only keys
   present in a micro-batch are read and written.

Micro-batches of query 1 must hold whole batches (all attempts of a txid).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallystream.state import hash_store as hs
from tallystream.state.versions import VersionedTable

GROUP_SCHEMA = "word STRING, txid BIGINT, delta BIGINT, touched BOOLEAN"
_STATE = StructType([StructField("value", LongType()), StructField("prev", LongType()),
                     StructField("txid", LongType())])
_OUT = StructType([StructField("field", StringType()), StructField("value", LongType()),
                   StructField("prev", LongType()), StructField("txid", LongType())])
STATE_NAME = "counter"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def batch_groups(rows: DataFrame, rule: str, initial: DataFrame | None, store: str = "wc",
                 text_col: str = "sentence") -> DataFrame:
    """Per (word, txid) of one micro-batch: the delta the rule applies, and visits."""
    if rule == "opaque":
        attempts = hs.batch_attempts(rows)
        groups = hs._last_attempt_groups(rows, attempts, text_col).select(
            "word", "txid", F.col("__D").cast("bigint").alias("delta"), F.lit(True).alias("touched"))
        if initial is None:
            return groups
        seen = (initial.filter(F.col("store") == store)
                .select(F.col("field").alias("word"), "txid")
                .join(attempts.select("txid"), "txid", "left_semi"))
        visits = (seen.join(groups.select("word", "txid"), ["word", "txid"], "left_anti")
                  .select("word", "txid", F.lit(0).cast("bigint").alias("delta"), F.lit(False).alias("touched")))
        return groups.unionByName(visits)
    deltas = hs.attempt_deltas(rows, text_col)
    if rule == "transactional":
        per = deltas.groupBy("word", "txid").agg(F.min_by("delta", "attempt").alias("delta"))
    elif rule == "nontransactional":
        per = deltas.groupBy("word", "txid").agg(F.sum("delta").alias("delta"))
    else:
        raise ValueError(f"unknown rule {rule!r}")
    return per.select("word", "txid", F.col("delta").cast("bigint"), F.lit(True).alias("touched"))


def run_group_deltas(stream: DataFrame, rule: str, groups_root: str, checkpoint: str,
                     initial_state: DataFrame | None = None, store: str = "wc",
                     text_col: str = "sentence", available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Query 1: publish each micro-batch's (word, txid) groups as one complete version."""
    spark = stream.sparkSession
    table = VersionedTable(spark, groups_root)

    def step(batch: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            return
        rows = batch.select("txid", "attempt", "seq", text_col)
        table.commit(batch_groups(rows, rule, initial_state, store, text_col), batch_id, publish=True)

    w = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else (
        w.trigger(processingTime=processing_time) if processing_time else w)
    return w.start()


def key_fold(rule: str) -> StatefulProcessor:
    """A processor applying ``rule`` to a key's (txid, delta) groups in txid order.

    The class is defined here, inside a function, so it travels to the Python
    workers by value and needs nothing but PySpark and pandas there.
    """
    state_schema, state_name = _STATE, STATE_NAME

    class KeyFold(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.state = handle.getValueState(state_name, state_schema)

        def handleInitialState(self, key, initialState, timerValues) -> None:
            r = initialState.iloc[0]
            prev = None if pd.isna(r["prev"]) else int(r["prev"])
            self.state.update((int(r["value"]), prev, int(r["txid"])))

        def handleInputRows(self, key, rows, timerValues):
            groups = pd.concat(list(rows), ignore_index=True).sort_values("txid", kind="stable")
            if self.state.exists():
                value, prev, txid = self.state.get()
                new = False
            else:
                value, prev, txid, new = 0, None, None, True
            changed = False
            for t, d, touched in zip(groups["txid"].tolist(), groups["delta"].tolist(),
                                     groups["touched"].tolist()):
                t, d = int(t), int(d)
                if rule == "nontransactional":
                    value, changed = value + d, True
                elif rule == "transactional":
                    if txid != t:
                        value, txid, changed = value + d, t, True
                elif txid == t:
                    value, changed = (prev or 0) + d, True
                elif touched:
                    prev = None if new else value
                    value, txid, changed = value + d, t, True
                new = new and not changed
            if changed:
                self.state.update((value, prev, txid))
                yield pd.DataFrame({"field": [key[0]], "value": [value], "prev": [prev], "txid": [txid]})

        def close(self) -> None:
            pass

    return KeyFold()


def run_key_fold(spark: SparkSession, rule: str, groups_root: str, checkpoint: str,
                 initial_state: DataFrame | None = None, store: str = "wc",
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Query 2: fold the published groups into per-key state (RocksDB state store)."""
    from tallystream.session import ship_package
    ship_package(spark)
    groups = (spark.readStream.schema(GROUP_SCHEMA).option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.parquet").parquet(groups_root))
    init = None
    if initial_state is not None:
        init = (initial_state.filter(F.col("store") == store)
                .select(F.col("field").alias("word"), "value", "prev", "txid").groupBy("word"))
    out = groups.groupBy("word").transformWithStateInPandas(
        key_fold(rule), _OUT, "Update", "None", initialState=init)
    w = out.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else (
        w.trigger(processingTime=processing_time) if processing_time else w)
    # Per-key state with named variables needs the RocksDB provider; the
    # provider is fixed when a query starts, so it is set for this start only.
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, ROCKSDB_PROVIDER)
    try:
        return w.start()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def store_from_state(spark: SparkSession, checkpoint: str, initial_state: DataFrame | None,
                     store: str = "wc") -> DataFrame:
    """The folded store: the state of every key, plus other stores of the initial table."""
    from tallystream.session import path_exists
    empty = spark.createDataFrame([], "store STRING, field STRING, value BIGINT, prev BIGINT, txid BIGINT")
    init = initial_state if initial_state is not None else empty
    rest = init.filter(F.col("store") != store).select("store", "field", "value", "prev", "txid")
    if not path_exists(spark, f"{checkpoint}/state"):
        return init.select("store", "field", "value", "prev", "txid")
    st = spark.read.format("statestore").option("stateVarName", STATE_NAME).load(checkpoint)
    folded = st.select(F.lit(store).alias("store"), F.col("key.word").alias("field"),
                       F.col("value.value").alias("value"), F.col("value.prev").alias("prev"),
                       F.col("value.txid").alias("txid"))
    return folded.unionByName(rest)
