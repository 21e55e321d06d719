"""Connecting any keyed store to the batch state updates, through bulk get and put.

A store answers two calls for whole tables of keys.  :class:`TableStore` keeps its rows in a
:class:`~tallystream.state.delta_table.DeltaTable`.  :class:`ClientStore` connects an outside store: each task makes its own client with the
user's factory and hands it keys and values in bulk.  Spark reduces a history of batches to a few numbers
per key first, so a store is asked once for each key, however often the key occurs.
"""

from __future__ import annotations

from typing import Callable, Iterator, Optional, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import ship_package
from tallystream.state.delta_table import DeltaTable

STORE_SCHEMA = "key STRING, value BIGINT, txid BIGINT"
BULK_KEYS = 5000  # keys of one call of a client


class KeyedStore:
    """Rows ``(key, value, txid)``, one for each key."""

    def get(self, keys: DataFrame) -> DataFrame:
        """The stored rows of ``keys(key)``; keys without a row are left out."""
        raise NotImplementedError

    def put(self, rows: DataFrame) -> None:
        """Store ``rows``, which have one row for each key.  Doing so again changes nothing."""
        raise NotImplementedError


class TableStore(KeyedStore):
    """A store in a table that grows by the changes of each put."""

    def __init__(self, table: DeltaTable):
        self.table = table

    def get(self, keys: DataFrame) -> DataFrame:
        return self.table.read(only=keys)

    def put(self, rows: DataFrame) -> None:
        latest = self.table.latest()
        self.table.commit(0 if latest is None else latest + 1, rows)


class Client:
    """What a client of an outside store must offer."""

    def multi_get(self, keys: Sequence[str]) -> list[Optional[tuple]]:
        """``(value, txid)`` of each key in order, or None."""
        raise NotImplementedError

    def multi_put(self, keys: Sequence[str], values: Sequence[tuple]) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class ClientStore(KeyedStore):
    """An outside store, reached from every task by a client that ``factory`` makes there."""

    def __init__(self, factory: Callable[[], Client]):
        self.factory = factory

    def _with_client(self, rows: DataFrame, call: Callable[[Client, dict], list]) -> DataFrame:
        ship_package(rows.sparkSession)
        factory = self.factory

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = factory()
            try:
                for batch in batches:
                    for at in range(0, batch.num_rows, BULK_KEYS):
                        found = call(client, batch.slice(at, BULK_KEYS).to_pydict())
                        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                                         ["key", "value", "txid"])
            finally:
                client.close()
        return rows.mapInArrow(run, STORE_SCHEMA)

    def get(self, keys: DataFrame) -> DataFrame:
        def call(client: Client, rows: dict) -> list:
            return [(k, *v) for k, v in zip(rows["key"], client.multi_get(rows["key"])) if v is not None]
        return self._with_client(keys.select("key").distinct(), call)

    def put(self, rows: DataFrame) -> None:
        def call(client: Client, rows: dict) -> list:
            client.multi_put(rows["key"], list(zip(rows["value"], rows["txid"])))
            return []
        self._with_client(rows.select("key", "value", "txid"), call).write.format("noop").mode("overwrite").save()


def sync_transactional(per_key: DataFrame, store: KeyedStore) -> None:
    """Apply the numbers of :func:`transactional_aggregates` to a store: one bulk get, one bulk put.

    The first batch of a key is left out if the store has already applied it.
    """
    old = store.get(per_key.select(F.col("word").alias("key"))).select(F.col("key").alias("word"), "value", "txid")
    applied = F.when(F.col("txid") == F.col("first_txid"), F.col("first_delta")).otherwise(0)
    value = F.coalesce("value", F.lit(0)) + F.col("sum") - applied
    store.put(per_key.join(old, "word", "left").select(F.col("word").alias("key"), value.alias("value"), F.col("max_txid").alias("txid")))


def transactional_aggregates(deltas: DataFrame) -> DataFrame:
    """Per word: the sum of first-attempt deltas per txid, the first txid and its delta, the last txid."""
    first = deltas.groupBy("word", "txid").agg(F.min_by("delta", "attempt").alias("d"))
    return first.groupBy("word").agg(F.sum("d").alias("sum"), F.min("txid").alias("first_txid"), F.min_by("d", "txid").alias("first_delta"),
                                     F.max("txid").alias("max_txid"))
