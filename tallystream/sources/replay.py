"""Replaying an archived table as a stream, in the order its batches were committed.

The table is range-partitioned on its order column and written as files,
one contiguous range per file; file modification times are then set in range
order.  A file stream read with ``maxFilesPerTrigger`` therefore delivers the
ranges one after another, like a source that emits batches in txid order.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


from tallystream.session import list_dir, path_exists, rename_path, set_mtime, write_small_file


def stage_ordered_files(df: DataFrame, order_cols: list[str], n_files: int, path: str,
                        range_cols: list[str] | None = None) -> str:
    """Write ``df`` under ``path`` as ``n_files`` files in ascending ``order_cols`` ranges.

    Ranges are cut on ``range_cols`` (default: ``order_cols``); cutting on the
    batch id alone keeps every batch whole inside one file, hence inside one
    micro-batch.

    Each file holds a contiguous range (sorted inside); modification times
    increase with the range.  Files are written to a new folder that is moved
    to ``path`` when complete, so an interrupted staging leaves nothing there; an
    already staged folder is left as it is.
    """
    spark = df.sparkSession
    if path_exists(spark, f"{path}/_STAGED"):
        return path
    attempt = f"{path}-{uuid.uuid4().hex}"
    (df.repartitionByRange(n_files, *(range_cols or order_cols)).sortWithinPartitions(*order_cols)
     .write.parquet(attempt))
    files = [f for f in list_dir(spark, attempt) if f.startswith("part-")]
    base = int(time.time() * 1000) - 1000 * (len(files) + 1)
    for i, name in enumerate(sorted(files)):
        set_mtime(spark, f"{attempt}/{name}", base + 1000 * i)
    write_small_file(spark, f"{attempt}/_STAGED", "staged")
    rename_path(spark, attempt, path)
    return path


def file_stream(spark: SparkSession, path: str, schema, files_per_trigger: int = 1) -> DataFrame:
    """A stream over staged files, oldest first, ``files_per_trigger`` files per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .option("pathGlobFilter", "part-*").parquet(path))


def stage_table_stream(spark: SparkSession, df: DataFrame, order_cols: list[str], n_files: int,
                       path: str, files_per_trigger: int = 1,
                       range_cols: list[str] | None = None) -> DataFrame:
    """Stage ``df`` (see :func:`stage_ordered_files`) and open it as a stream."""
    stage_ordered_files(df, order_cols, n_files, path, range_cols)
    return file_stream(spark, path, df.schema, files_per_trigger)


