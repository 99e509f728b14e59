"""Session helpers: where intermediate tables go and how lineage is cut."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Intermediate tables and checkpoints go there so that a lost executor can
    be recovered from shared storage.  The setting is read from the session;
    it is never replaced here.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    current = sc.getCheckpointDir()
    if not current:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return current.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and return it.

    Used where a plan is read several times and must give the same rows each
    time (for example after range partitioning), and to keep long lineages short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Jobs that run Python on executors (explanations, model calls, API pages)
    call this first.  The package is zipped into the shared folder when that
    folder is a filesystem path (otherwise next to the driver, from where
    Spark's file server distributes it) and registered with ``addPyFile``;
    where the package is already installed on the executors the zip is
    simply redundant.
    """
    sc = spark.sparkContext
    if getattr(sc, "_paylens_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    shared = shared_dir(spark)
    local = shared[len("file:"):] if shared.startswith("file:") else (shared if "://" not in shared else None)
    if local is not None:
        folder = os.path.join(local, "paylens-pyfiles")
        os.makedirs(folder, exist_ok=True)
        path = os.path.join(folder, f"paylens-{uuid.uuid4().hex}.zip")
    else:
        fd, path = tempfile.mkstemp(prefix="paylens-", suffix=".zip")
        os.close(fd)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for folder_name, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder_name, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._paylens_shipped = True


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the stored table.

    Used before a plan that reads the same expensive input in several
    branches: each branch then scans only the columns (and partitions) it
    needs instead of recomputing the input's shuffles.
    """
    path = f"{shared_dir(df.sparkSession)}/paylens-tables/{name}-{uuid.uuid4().hex}"
    _write(df, path, partition_by)
    return _read_back(df, path)


OPEN_FILES = 16  # partitions that a task writes side by side; with more it sorts its remaining rows


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    # a task keeps a file open for each partition, so that rows need not be sorted by partition first
    with _set(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        writer.parquet(path)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    # an empty partitioned table has no file to take the columns from
    return df.sparkSession.read.schema(df.schema).parquet(path).select([f"`{c}`" for c in df.columns])


def _hadoop(spark: SparkSession, path: str):
    """The Hadoop path object of ``path`` and its file system."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a table was written completely at ``path``."""
    done, files = _hadoop(spark, f"{path}/_SUCCESS")
    return files.exists(done)


def _state_of(spark: SparkSession, source: str) -> str:
    """Names, sizes and times of all files below ``source``."""
    where, files = _hadoop(spark, source)
    found, each = [], files.listFiles(where, True)
    while each.hasNext():
        f = each.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return repr(sorted(found))


# what this process stored, by shared folder, name and source
_stored: dict[tuple[str, str, str], str] = {}


def stored_once(df: DataFrame, name: str, source: str, partition_by: list[str] | None = None) -> DataFrame:
    """The table of ``df``, which is made from the files at ``source`` alone: written once, reused while they are unchanged.

    Jobs and later runs with the same shared folder share one copy.  A copy
    that this process made of an older state of the files is removed.
    """
    spark = df.sparkSession
    shared = shared_dir(spark)
    # the plan stands for the code that makes the table
    made_by = re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString())
    digest = hashlib.sha256(f"{made_by}|{source}|{_state_of(spark, source)}".encode()).hexdigest()[:24]
    path = f"{shared}/paylens-tables/{name}-{digest}"
    if not is_stored(spark, path):
        # written aside and then renamed, so that jobs that run at once do not disturb each other
        aside = f"{shared}/paylens-tables/{name}-{uuid.uuid4().hex}"
        _write(df, aside, partition_by)
        where, files = _hadoop(spark, aside)
        if is_stored(spark, path) or not files.rename(where, _hadoop(spark, path)[0]):
            return _read_back(df, aside)
        older = _stored.get((shared, name, source))
        if older is not None:
            files.delete(_hadoop(spark, older)[0], True)
        _stored[shared, name, source] = path
    return _read_back(df, path)


@contextmanager
def _set(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    before = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def released_shuffles(spark: SparkSession) -> Iterator[None]:
    """DataFrames made inside drop their shuffle files as soon as a query over them ends.

    For jobs of several large steps that store what the next step needs: without
    this, the files of all steps stay on the executors' disks together.
    """
    with _set(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        yield
