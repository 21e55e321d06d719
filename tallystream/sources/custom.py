"""A user-written streaming source: sentences drawn from a phrase pool.

Built on PySpark's Python data source API.  Offsets are sentence numbers; the
rows of any offset range are a pure function of the range, the seed and the
pool, so a batch re-read after a failure is identical (a transactional
source).  ``repeatable=False`` mixes the read time into the draws instead,
for sources whose replays may differ.

Spark doesn't tell such a source where a restarted stream goes on.  So the source notes in
``position_path``, a file beside the stream's checkpoint, how far it has offered sentences, and goes on offering from there.
"""

from __future__ import annotations

import time

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition


def phrase_pool_source():
    """The data source class ``phrase_pool_sentences``.

    Classes are defined inside this function so they travel to Spark's Python
    processes by value: they need only PySpark, PyArrow and xxhash there.
    """

    def open_path(uri: str):
        """The file system of a path that names its scheme, and the path there."""
        from pyarrow import fs
        if uri.startswith("file:"):
            return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
        return fs.FileSystem.from_uri(uri)

    class _Range(InputPartition):
        def __init__(self, start: int, end: int):
            self.start, self.end = start, end

    class PhrasePoolStreamReader(DataSourceStreamReader):
        def __init__(self, options: dict):
            self.pool_path = options["pool_path"]
            self.rows_per_batch = int(options.get("rows_per_batch", 1000))
            self.total_rows = int(options.get("total_rows", 10_000))
            self.seed = int(options.get("seed", 0))
            self.splits = int(options.get("splits", 4))
            self.repeatable = options.get("repeatable", "true").lower() == "true"
            self.position_path = options["position_path"]
            self._latest = None

        def initialOffset(self) -> dict:
            return {"seq": 0}

        def latestOffset(self) -> dict:
            if self._latest is None:
                self._latest = self._noted()
            if self._latest < self.total_rows:
                self._latest = min(self.total_rows, self._latest + self.rows_per_batch)
                self._note(self._latest)  # before Spark learns of it, so a restart never offers less
            return {"seq": self._latest}

        def _noted(self) -> int:
            fs, path = open_path(self.position_path)
            if fs.get_file_info(path).type.name == "NotFound":
                return 0
            with fs.open_input_stream(path) as f:
                return int(f.read())

        def _note(self, position: int) -> None:
            fs, path = open_path(self.position_path)
            fs.create_dir(path.rpartition("/")[0], recursive=True)
            with fs.open_output_stream(path + ".new") as f:
                f.write(str(position).encode())
            fs.move(path + ".new", path)

        def partitions(self, start: dict, end: dict):
            lo, hi = int(start["seq"]), int(end["seq"])
            step = max(1, -(-(hi - lo) // self.splits))
            return [_Range(s, min(hi, s + step)) for s in range(lo, hi, step)]

        def commit(self, end: dict) -> None:
            pass

        def read(self, partition):
            import pyarrow as pa
            import pyarrow.parquet as pq
            import xxhash
            fs, path = open_path(self.pool_path)
            pool = pq.read_table(path, filesystem=fs, columns=["phrase_id", "phrase"]).to_pydict()
            pairs = sorted(zip(pool["phrase_id"], pool["phrase"]))
            size = len(pairs)
            salt = "" if self.repeatable else f":{time.time_ns()}"
            for start in range(partition.start, partition.end, 10_000):
                seqs = range(start, min(start + 10_000, partition.end))
                drawn = [pairs[xxhash.xxh64_intdigest(f"{self.seed}:{seq}{salt}") % size] for seq in seqs]
                yield pa.RecordBatch.from_arrays([pa.array(seqs, pa.int64()), pa.array([i for i, _ in drawn], pa.int64()),
                                                  pa.array([phrase for _, phrase in drawn], pa.string())], ["seq", "phrase_id", "sentence"])

    class PhrasePoolSource(DataSource):
        """``spark.readStream.format("phrase_pool_sentences").option("pool_path", ...)``."""

        @classmethod
        def name(cls) -> str:
            return "phrase_pool_sentences"

        def schema(self) -> str:
            return "seq BIGINT, phrase_id BIGINT, sentence STRING"

        def streamReader(self, schema):
            return PhrasePoolStreamReader(self.options)

    return PhrasePoolSource


def register(spark) -> None:
    from tallystream.session import ship_package
    ship_package(spark)
    spark.dataSource.register(phrase_pool_source())
