"""Hooks for user Python code, run on Arrow batches inside Spark tasks.

* :func:`process_rows`   per-row code with set-up and clean-up that may emit
                          any number of rows and hold rows back (flush at clean-up)
* :func:`combine_by_key` a combiner (init, combine, zero): partial results per
                          task, then one small merge per key
* :func:`fold_by_key`    a reducer with no merge step, applied in order per key
* :func:`aggregate_batches` a per-batch aggregator that keeps state and emits
                          rows at any point of the batch
* :func:`partition_persist` an updater handed every task's rows of each batch,
                          writing to a store and emitting rows

Rows reach user code as plain dicts; the functions here only move batches in
and out, and Spark does the partitioning and shuffles.
"""

from __future__ import annotations

from typing import Any, Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystream.session import ship_package


# Partial results that a task holds before it passes them on to be merged, and rows before it emits them.
HELD_KEYS = 100_000
HELD_ROWS = 1024


def _records(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows as dicts; nulls are ``None`` and integers keep all their digits."""
    yield from batch.to_pylist()


def _frame(rows: list, schema: StructType) -> pa.RecordBatch:
    arrow = to_arrow_schema(schema)
    columns = zip(*rows) if rows else ([] for _ in arrow)
    return pa.RecordBatch.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow)


class RowProcessor:
    """Base class for per-row code: override ``execute`` and optionally the others."""

    def prepare(self) -> None:
        pass

    def execute(self, row: dict) -> Iterable[tuple]:
        return ()

    def cleanup(self) -> Iterable[tuple]:
        return ()


def process_rows(df: DataFrame, factory: Callable[[], RowProcessor], schema: StructType | str,
                 cluster_by: Sequence[str] = (), order_by: Sequence[str] = ()) -> DataFrame:
    """Run a :class:`RowProcessor` over every task's rows.

    Each task builds one processor, calls ``prepare`` once, ``execute`` per row
    and ``cleanup`` at the end; rows a processor holds back are emitted from
    ``cleanup``.  ``cluster_by``/``order_by`` put related rows in one task and
    in order when the processor relies on that.
    """
    ship_package(df.sparkSession)
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    src = df
    if cluster_by:
        src = src.repartition(*cluster_by)
    if order_by:
        src = src.sortWithinPartitions(*order_by)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proc = factory()
        proc.prepare()
        for batch in batches:
            out: list = []
            for row in _records(batch):
                out.extend(proc.execute(row))
            if out:
                yield _frame(out, out_schema)
        tail = list(proc.cleanup())
        if tail:
            yield _frame(tail, out_schema)

    return src.mapInArrow(run, out_schema)


class Combiner:
    """A combiner aggregator: ``init`` maps a row to a value, ``combine`` merges two, ``zero`` is empty."""

    def init(self, row: dict) -> Any:
        raise NotImplementedError

    def combine(self, a: Any, b: Any) -> Any:
        raise NotImplementedError

    def zero(self) -> Any:
        raise NotImplementedError


def combine_by_key(df: DataFrame, keys: Sequence[str], combiner: Combiner,
                   value_fields: StructType | str) -> DataFrame:
    """Aggregate with a user combiner, partially per task, then merged per key.

    The first step keeps one partial value per key a task has seen; the
    second step merges at most one partial per task and key, so a hot key
    costs one row per task.  Values are tuples matching ``value_fields``.
    With no keys the result is one row, ``zero()`` for empty input.
    """
    ship_package(df.sparkSession)
    vschema = StructType.fromDDL(value_fields) if isinstance(value_fields, str) else value_fields
    keys = list(keys)
    key_schema = [df.schema[k] for k in keys]
    partial_schema = StructType([*key_schema, *vschema.fields])
    names = vschema.fieldNames()

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for batch in batches:
            for row in _records(batch):
                k = tuple(row[c] for c in keys)
                v = combiner.init(row)
                acc[k] = combiner.combine(acc[k], v) if k in acc else v
                if len(acc) >= HELD_KEYS:
                    yield _frame([(*k, *v) for k, v in acc.items()], partial_schema)
                    acc = {}
        rows = [(*k, *v) for k, v in acc.items()]
        if rows:
            yield _frame(rows, partial_schema)

    def merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Partials arrive sorted by key; each key's partials are contiguous.
        out, cur, total = [], None, None
        for batch in batches:
            for row in _records(batch):
                k = tuple(row[c] for c in keys)
                v = tuple(row[n] for n in names)
                if k != cur:
                    if cur is not None:
                        out.append((*cur, *total))
                    cur, total = k, combiner.zero()
                total = combiner.combine(total, v)
            if len(out) >= HELD_ROWS:
                yield _frame(out, partial_schema)
                out = []
        if cur is not None:
            out.append((*cur, *total))
        if out:
            yield _frame(out, partial_schema)

    part = df.mapInArrow(partials, partial_schema)
    if keys:
        return (part.repartition(*keys).sortWithinPartitions(*keys)
                .mapInArrow(merge_sorted, partial_schema))
    # Global aggregate: zero is the identity of combine, so adding one zero row
    # gives exactly one output row, zero() itself for empty input.  Partials
    # number one per task, so a single merge task is bounded.
    zero = df.sparkSession.createDataFrame([tuple(combiner.zero())], vschema)
    return part.unionByName(zero).repartition(1).mapInArrow(merge_sorted, partial_schema)


class Reducer:
    """A reducer aggregator: ``init`` gives a start state, ``reduce`` folds one row in."""

    def init(self) -> Any:
        raise NotImplementedError

    def reduce(self, state: Any, row: dict) -> Any:
        raise NotImplementedError

    def result(self, state: Any) -> tuple:
        return tuple(state)


def fold_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], reducer: Reducer,
                result_fields: StructType | str) -> DataFrame:
    """Fold each key's rows in ``order`` with a reducer that has no merge step.

    Rows are hash-partitioned by key and sorted within tasks, then streamed:
    a key's rows are contiguous, so only one key's state is held at a time and
    no group is loaded whole.  A reducer without a merge step is sequential
    per key by nature; a key holding a third of the rows takes one task.
    """
    ship_package(df.sparkSession)
    rschema = StructType.fromDDL(result_fields) if isinstance(result_fields, str) else result_fields
    keys = list(keys)
    out_schema = StructType([*[df.schema[k] for k in keys], *rschema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cur_key, state, out = None, None, []
        for batch in batches:
            for row in _records(batch):
                k = tuple(row[c] for c in keys)
                if k != cur_key:
                    if cur_key is not None:
                        out.append((*cur_key, *reducer.result(state)))
                    cur_key, state = k, reducer.init()
                state = reducer.reduce(state, row)
            if len(out) >= HELD_ROWS:
                yield _frame(out, out_schema)
                out = []
        if cur_key is not None:
            out.append((*cur_key, *reducer.result(state)))
        if out:
            yield _frame(out, out_schema)

    src = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return src.mapInArrow(run, out_schema)


class BatchAggregator:
    """A general per-batch aggregator.

    ``init(batch, emit)`` starts a batch and returns its state;
    ``aggregate(state, row, emit)`` sees each row in order;
    ``complete(state, emit)`` ends the batch.  ``emit(tuple)`` may be called
    anywhere to output a row.
    """

    def init(self, batch: tuple, emit: Callable[[tuple], None]) -> Any:
        return None

    def aggregate(self, state: Any, row: dict, emit: Callable[[tuple], None]) -> Any:
        return state

    def complete(self, state: Any, emit: Callable[[tuple], None]) -> None:
        pass


def aggregate_batches(df: DataFrame, batch_cols: Sequence[str], order: Sequence[str],
                      aggregator: BatchAggregator, schema: StructType | str) -> DataFrame:
    """Run a :class:`BatchAggregator` over each batch, rows in ``order``.

    Batches are hash-partitioned by their id and streamed in order through
    one aggregator per task; a batch is a bounded unit of a stream.
    """
    ship_package(df.sparkSession)
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    batch_cols = list(batch_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list = []
        emit = out.append
        cur, state = None, None
        for batch in batches:
            for row in _records(batch):
                b = tuple(row[c] for c in batch_cols)
                if b != cur:
                    if cur is not None:
                        aggregator.complete(state, emit)
                    cur = b
                    state = aggregator.init(b, emit)
                state = aggregator.aggregate(state, row, emit)
            if len(out) >= HELD_ROWS:
                yield _frame(out, out_schema)
                out.clear()
        if cur is not None:
            aggregator.complete(state, emit)
        if out:
            yield _frame(out, out_schema)

    src = df.repartition(*batch_cols).sortWithinPartitions(*batch_cols, *order)
    return src.mapInArrow(run, out_schema)


class PartitionUpdater:
    """State handed every (batch, bucket) slice of one task, in batch order.

    ``begin`` opens a slice, ``update`` receives its rows and may return rows,
    ``commit`` ends it (and may return rows); ``close`` ends the task.  One
    updater serves a whole task, so it can hold a client or a buffer.
    """

    def begin(self, batch: tuple, bucket: int) -> None:
        pass

    def update(self, rows: list[dict]) -> Iterable[tuple]:
        return ()

    def commit(self) -> Iterable[tuple]:
        return ()

    def close(self) -> Iterable[tuple]:
        return ()


def partition_persist(df: DataFrame, batch_cols: Sequence[str], bucket_col: str,
                      factory: Callable[[], PartitionUpdater], schema: StructType | str) -> DataFrame:
    """Hand every (batch, bucket) slice to the task's updater, in batch order.

    ``bucket_col`` is a logical partition (e.g. a hash bucket of the key), so
    what an updater writes does not depend on the cluster's task layout and a
    retried task sees the same slices again.
    """
    ship_package(df.sparkSession)
    out_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    batch_cols = list(batch_cols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list = []
        upd = factory()
        cur, buf = None, []

        def flush():
            if cur is None:
                return
            upd.begin(cur[:-1], int(cur[-1]))
            out.extend(upd.update(buf))
            out.extend(upd.commit())

        for batch in batches:
            for row in _records(batch):
                key = (*[row[c] for c in batch_cols], row[bucket_col])
                if key != cur:
                    flush()
                    cur, buf = key, []
                buf.append(row)
            if len(out) >= HELD_ROWS:
                yield _frame(out, out_schema)
                out.clear()
        flush()
        out.extend(upd.close())
        if out:
            yield _frame(out, out_schema)

    src = df.repartition(bucket_col).sortWithinPartitions(bucket_col, *batch_cols)
    return src.mapInArrow(run, out_schema)
