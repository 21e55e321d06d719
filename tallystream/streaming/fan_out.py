"""One stream that feeds several outputs, each exactly once."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystream.sources.topic import RECORD_KEY
from tallystream.state.versions import VersionedTable


def run_fan_out(records: DataFrame, outputs: dict[str, tuple[VersionedTable, Callable[[DataFrame], DataFrame]]], checkpoint: str) -> StreamingQuery:
    """Read a topic once and write what each of ``outputs`` makes of its records to that output's own table.

    A micro-batch is one version of every table, so a table remembers the last batch it took.  If a run stops
    when only some outputs have taken a batch, the others alone take it after the restart.  A record that arrives again is left out: with each version a
    table notes how far every partition has come.  Offsets of a partition must arrive in ascending order.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        waiting = {name: output for name, output in outputs.items() if not output[0].has(batch_id)}
        if not waiting:
            return
        # All outputs have taken the batches before this one.
        table = next(iter(waiting.values()))[0]
        last = table.latest(before=batch_id)
        reached = [] if last is None else table.meta(last)["reached"]
        ends = batch.sparkSession.createDataFrame(reached, "topic STRING, partition INT, reached BIGINT")
        new = batch.join(F.broadcast(ends), ["topic", "partition"], "left").where("reached is null or offset >= reached")
        new = new.drop("reached").dropDuplicates(list(RECORD_KEY)).persist()
        try:
            found = new.groupBy("topic", "partition").agg(F.max("offset") + 1).collect()
            now = sorted(({(t, p): end for t, p, end in reached} | {(t, p): end for t, p, end in found}).items())
            for output, make in waiting.values():
                output.commit(make(new), batch_id, meta={"reached": [[t, p, end] for (t, p), end in now]})
        finally:
            new.unpersist()
    return records.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
