"""Session construction and the shared folder for checkpoints and state tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tallystream", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings every job here assumes.

    AQE is on so joins re-plan at runtime (broadcast of small shuffled sides,
    skew splitting); the session time zone is UTC so timestamps print and
    compare the same everywhere; streaming state lives in RocksDB so large
    keyed state (seen positions, totals) is not bound by executor heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved state and staged streams.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set and the session runs in local mode, a fresh folder is
    made under the system temp dir and set as the context's checkpoint folder
    (local mode has a single machine, so that folder is shared).
    On a cluster an unset value is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS, object store) "
                "before running jobs that save state")
        root = tempfile.mkdtemp(prefix="tallystream-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the checkpoint root for one run's outputs."""
    return "/".join([checkpoint_root(spark), *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the checkpoint root (same parts give the same path)."""
    return "/".join([checkpoint_root(spark), *parts])


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on any Hadoop file system ([] if absent)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_small_file(spark: SparkSession, path: str, text) -> None:
    """Write a few bytes (text or bytes) from the driver, without a Spark job."""
    p, fs = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8") if isinstance(text, str) else text))
    finally:
        out.close()


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, as ``--py-files`` would.

    Operators that run library Python inside tasks call this first.  The
    package is zipped once per application into the shared checkpoint folder
    (named by its content hash) and added with ``addPyFile``; where the
    package is already installed on the executors this changes nothing.
    """
    import hashlib
    import io
    import zipfile

    import tallystream
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(tallystream.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in sorted(os.walk(pkg_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.writestr(zipfile.ZipInfo(arc, date_time=(2020, 1, 1, 0, 0, 0)), open(full, "rb").read())
    data = buf.getvalue()
    path = f"{checkpoint_root(spark)}/py/tallystream-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    if not path_exists(spark, path):
        write_small_file(spark, path, data)
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def read_small_file(spark: SparkSession, path: str) -> str:
    p, fs = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark would use for it, for readers outside Spark."""
    p, fs = _fs(spark, path)
    return str(fs.makeQualified(p).toString())


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place (atomic on HDFS and local file systems)."""
    p_src, fs = _fs(spark, src)
    p_dst, _ = _fs(spark, dst)
    fs.mkdirs(p_dst.getParent())
    if not fs.rename(p_src, p_dst):
        raise IOError(f"could not move {src} to {dst}")


def path_identity(spark: SparkSession, path: str) -> str:
    """Size and modification time of a file or folder, to tell versions of an input apart."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return "absent"
    status = fs.getFileStatus(p)
    return f"{fs.getContentSummary(p).getLength()}:{status.getModificationTime()}"


def table_bytes(spark: SparkSession, path: str) -> int:
    """Bytes on disk under a file or folder (0 if absent)."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def set_mtime(spark: SparkSession, path: str, millis: int) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.setTimes(p, int(millis), -1)


def digest(text: str) -> str:
    import hashlib
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]
