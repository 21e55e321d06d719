"""Versioned tables: each committed batch writes a complete new version.

A version is a folder ``v=<number>`` holding one or more attempt folders; an
attempt is complete once Spark's job commit has written its ``_SUCCESS``
marker.  Readers only see complete attempts, so a batch that failed half way
is never visible, and a batch run again after a failure writes a fresh
attempt instead of overwriting anything.  Every attempt of one version holds
the same rows (the batch and the state it starts from are the same), so any
complete attempt can be read.

Nothing is deleted here; retention of old versions is left to the owner of
the folder.
"""

from __future__ import annotations

import json
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystream.session import list_dir, path_exists, read_small_file, rename_path, scratch_path, write_small_file


def written(df: DataFrame, *name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint root, and return the table read from there."""
    path = scratch_path(df.sparkSession, *name)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _vdir(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def _complete_attempts(self, version: int) -> list[str]:
        vdir = self._vdir(version)
        return [f"{vdir}/{a}" for a in list_dir(self.spark, vdir)
                if not a.startswith("_") and not a.endswith(".meta")
                and path_exists(self.spark, f"{vdir}/{a}/_SUCCESS")]

    def versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.root):
            if name.startswith("v=") and self._complete_attempts(int(name[2:])):
                out.append(int(name[2:]))
        return sorted(out)

    def latest(self, before: int | None = None) -> int | None:
        vs = [v for v in self.versions() if before is None or v < before]
        return vs[-1] if vs else None

    def has(self, version: int) -> bool:
        return bool(self._complete_attempts(version))

    def read(self, version: int, schema: str | None = None) -> DataFrame:
        attempts = self._complete_attempts(version)
        if not attempts:
            raise FileNotFoundError(f"no complete version {version} under {self.root}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(attempts[0])

    def read_all(self) -> DataFrame | None:
        """The union of one complete attempt of every version (for append-style outputs)."""
        paths = [self._complete_attempts(v)[0] for v in self.versions()]
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def commit(self, df: DataFrame, version: int, meta: dict | None = None,
               publish: bool = False, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a complete attempt of ``version``, parted by ``partition_by``; returns its folder.

        With ``publish`` the attempt is written under ``_incoming`` and moved
        into place once complete, so a reader listing the folder (such as a
        file stream) never sees part of an attempt.
        """
        name = uuid.uuid4().hex
        path = f"{self._vdir(version)}/{name}"
        if meta is not None:
            write_small_file(self.spark, path + ".meta", json.dumps(meta))
        if publish:
            incoming = f"{self.root}/_incoming/{name}"
            df.write.partitionBy(*partition_by).parquet(incoming)
            rename_path(self.spark, incoming, path)
        else:
            df.write.partitionBy(*partition_by).parquet(path)
        return path

    def meta(self, version: int) -> dict:
        attempts = self._complete_attempts(version)
        if not attempts:
            return {}
        mpath = attempts[0] + ".meta"
        if not path_exists(self.spark, mpath):
            return {}
        return json.loads(read_small_file(self.spark, mpath))
