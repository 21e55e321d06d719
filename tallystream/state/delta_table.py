"""A keyed table that grows by the changes of each commit instead of being rewritten.

A commit writes one small run with the new rows of the keys it changes.  When ``fan_out`` runs of one size have
piled up they are merged into a single larger run, so a row is rewritten only as often as the table
has sizes.  The newest row of a key is the one that counts.  A small list, moved into place once
everything else is written, names the runs of each version: readers see whole commits only, and earlier versions stay
readable.  Keys are dealt into slots by their first column, and larger runs are parted by slot, so a reader that names
its keys reads only their slots.

A commit may say which rows are still to be kept.  The others are gone from every later version, and from
the files when their run is merged.  Files themselves are not deleted here; retention of old runs is left to the owner of the folder.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystream.session import list_dir, read_small_file, rename_path, write_small_file

SLOTS = 16


class DeltaTable:
    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], fan_out: int = 4):
        self.spark, self.root, self.keys, self.fan_out = spark, root.rstrip("/"), list(keys), fan_out
        self.columns = StructType.fromDDL(schema).fieldNames()
        self.stored = f"{schema}, _version BIGINT, _slot INT"

    def _slot(self) -> Column:
        return F.pmod(F.hash(self.keys[0]), F.lit(SLOTS)).cast("int")

    def versions(self) -> list[int]:
        return [int(name[:-5]) for name in list_dir(self.spark, f"{self.root}/versions") if name.endswith(".json")]

    def latest(self) -> int | None:
        return max(self.versions(), default=None)

    def _describe(self, version: int | None) -> dict:
        if version is None:
            return {"runs": [], "meta": {}, "keep": "true"}
        return json.loads(read_small_file(self.spark, f"{self.root}/versions/{version:012d}.json"))

    def meta(self, version: int | None = None) -> dict:
        """What was noted with a version, by default the latest."""
        return self._describe(self.latest() if version is None else version)["meta"]

    def _newest(self, runs: list[dict], keep: str) -> DataFrame:
        """The newest row of each key in these runs, if it is to be kept."""
        rows = self.spark.read.schema(self.stored)
        # Runs differ in layout (parted by slot or not), so each is opened by itself.
        every = reduce(DataFrame.unionByName, [rows.parquet(f"{self.root}/runs/{r['name']}") for r in runs])
        if len(runs) == 1:
            return every.where(keep)
        others = [c for c in (*self.columns, "_version", "_slot") if c not in self.keys]
        return every.groupBy(*self.keys).agg(F.max_by(F.struct(*others), "_version").alias("row")).select(*self.keys, "row.*").where(keep)

    def read(self, version: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The rows of a version, by default the latest.

        ``only`` holds some or all key columns, the first one included; rows whose keys it lacks are left out.  Nulls are equal.
        """
        found = self._describe(self.latest() if version is None else version)
        if not found["runs"]:
            return self.spark.createDataFrame([], self.stored).select(*self.columns)
        rows = self._newest(found["runs"], found["keep"])
        if only is not None:
            keys = [k for k in self.keys if k in only.columns]
            wanted = only.select(*keys).distinct()
            slots = [r[0] for r in wanted.select(self._slot()).distinct().collect()]
            wanted = wanted.select(*(F.col(k).alias(f"_{k}") for k in keys))
            same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            rows = rows.where(F.col("_slot").isin(slots)).join(wanted, same, "left_semi")
        return rows.select(*self.columns)

    def _write(self, rows: DataFrame, level: int) -> dict:
        name = uuid.uuid4().hex
        if level:
            rows.repartitionByRange("_slot", *self.keys).write.partitionBy("_slot").parquet(f"{self.root}/runs/{name}")
        else:
            rows.write.parquet(f"{self.root}/runs/{name}")
        return {"name": name, "level": level}

    def commit(self, version: int, changes: DataFrame, meta: dict | None = None, keep: str = "true") -> None:
        """Add ``changes``, one whole row for each changed key, as a new version after all others.

        ``keep`` is an SQL condition; rows that fail it are dropped from this version on.
        """
        latest = self.latest()
        if latest is not None and version <= latest:
            raise ValueError(f"version {version} does not follow version {latest}")
        rows = changes.select(*self.columns, F.lit(version).cast("bigint").alias("_version"), self._slot().alias("_slot"))
        runs = [*self._describe(latest)["runs"], self._write(rows, 0)]
        level = 0
        while len(full := [r for r in runs if r["level"] == level]) >= self.fan_out:
            merged = self._write(self._newest(full, keep), level + 1)
            runs = [r for r in runs if r["level"] != level] + [merged]
            level += 1
        written = f"{self.root}/versions/_{uuid.uuid4().hex}"
        write_small_file(self.spark, written, json.dumps({"runs": runs, "meta": meta or {}, "keep": keep}))
        rename_path(self.spark, written, f"{self.root}/versions/{version:012d}.json")


def run_keyed_changes(stream: DataFrame, table: DeltaTable, changes: Callable[[DataFrame], DataFrame], checkpoint: str,
                      noted: Callable[[DataFrame], dict] = lambda batch: {}, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Commit ``changes(micro-batch)`` to ``table`` for each micro-batch of a stream, exactly once.

    A version is the number of its micro-batch plus one.  A micro-batch that Spark runs again because it was stopped before it
    noted its end is recognised by its version and left alone.  ``noted(micro-batch)`` may give further arguments of the commit.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        latest = table.latest()
        if latest is not None and batch_id + 1 <= latest:
            return
        rows = batch.persist()
        try:
            table.commit(batch_id + 1, changes(rows), **noted(rows))
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
