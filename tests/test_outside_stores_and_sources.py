"""User-written stores and sources: another store can be connected, and a restarted source repeats nothing."""

import json
import os
import tempfile
import zlib

from tallystream.session import full_path
from tallystream.sources.custom import register
from tallystream.sources.tables import table_path
from tallystream.state import kv_store


def test_an_outside_store_can_be_connected(spark):
    """The store keeps a small file for each key, and its client is made in the tasks."""
    root = tempfile.mkdtemp(prefix="run-")

    class Files(kv_store.Client):
        def path(self, key):
            return os.path.join(root, str(zlib.crc32(key.encode())))

        def multi_get(self, keys):
            return [tuple(json.load(open(self.path(k)))) if os.path.exists(self.path(k)) else None for k in keys]

        def multi_put(self, keys, values):
            for k, v in zip(keys, values):
                with open(self.path(k), "w") as f:
                    json.dump(v, f)

    store = kv_store.ClientStore(Files)
    rows = lambda data: spark.createDataFrame(data, kv_store.STORE_SCHEMA)
    store.put(rows([("a", 10, 3), ("b", 20, 4), ("é", 5, 1)]))
    deltas = spark.createDataFrame([("a", 3, 0, 100), ("a", 5, 0, 1), ("a", 5, 1, 50), ("b", 5, 0, 2), ("new", 6, 1, 7)], "word string, txid long, attempt int, delta long")
    kv_store.sync_transactional(kv_store.transactional_aggregates(deltas), store)
    found = {tuple(r) for r in store.get(rows([(k, None, None) for k in ("a", "b", "é", "new", "none")])).collect()}
    assert found == {("a", 11, 5), ("b", 22, 5), ("é", 5, 1), ("new", 7, 6)}
    # The last batches come once more after a failure, and are known.
    kv_store.sync_transactional(kv_store.transactional_aggregates(deltas.where("txid > 3")), store)
    assert {tuple(r) for r in store.get(rows([("a", 0, 0), ("new", 0, 0)])).collect()} == {("a", 11, 5), ("new", 7, 6)}


def test_a_restarted_source_goes_on_where_it_stopped(spark, sf001):
    register(spark)
    root = tempfile.mkdtemp(prefix="run-")

    def run(total, per_batch):
        stream = (spark.readStream.format("phrase_pool_sentences").option("pool_path", full_path(spark, table_path(sf001, "phrase_pool")))
                  .option("position_path", full_path(spark, f"{root}/position")).option("total_rows", total).option("rows_per_batch", per_batch).load())
        query = stream.writeStream.format("parquet").option("path", f"{root}/out").option("checkpointLocation", f"{root}/progress").start()
        query.processAllAvailable()
        query.stop()
        return sorted(r.seq for r in spark.read.parquet(f"{root}/out").collect())
    assert run(900, 300) == list(range(900))
    assert run(900, 300) == list(range(900))
    assert run(1500, 100) == list(range(1500))
