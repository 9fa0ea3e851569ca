"""Session helpers: table loading and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, types as T

from . import schemas

_DECLARED = {
    "history_lines": schemas.HISTORY_LINES,
    "topic_messages": schemas.TOPIC_RECORD,
    "device_file_lines": schemas.FILE_LINES,
    "places": schemas.PLACES,
    "stored_readings": schemas.STORED_READINGS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table `name` stored as `<data_dir>/<name>.parquet` with its declared schema."""
    reader = spark.read
    if name in _DECLARED:
        reader = reader.schema(_DECLARED[name])
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from `spark.checkpoint.dir`.

    Local sessions without the setting get a fresh folder under the system
    temporary directory; a cluster session without it is an error, because a
    machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="thermoflow-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir()
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str, below: str | None = None) -> str:
    """A new, not yet existing folder below `below` (default: the shared folder), unique per call."""
    return f"{(below or shared_dir(spark)).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def local_path(spark: SparkSession, path: str) -> str | None:
    """`path` as a plain path if it lies in a mounted file system, which every task can open; else None."""
    fs, target = _file_system(spark, path)
    return fs.makeQualified(target).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def folder_size(spark: SparkSession, path: str) -> int:
    """The number of files and folders directly in the folder `path`; 0 if there is none."""
    fs, target = _file_system(spark, path)
    return len(fs.listStatus(target)) if fs.exists(target) else 0


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """Within this context, a Spark task lists many folders or files; by default each gets its own task.

    A stream lists its files as it runs, so it must also end within.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def complete_below(spark: SparkSession, path: str) -> str | None:
    """A completely written folder directly below `path`, if there is one."""
    fs, pattern = _file_system(spark, f"{path.rstrip('/')}/*/_SUCCESS")
    found = fs.globStatus(pattern)
    return found[0].getPath().getParent().toString() if found else None


def written_once(spark: SparkSession, place: str, write: Callable[[str], None]) -> str:
    """The folder below `place` that `write(folder)` has completely written, now or in an earlier run."""
    done = complete_below(spark, place)
    if done is None:
        done = fresh_dir(spark, "data", below=place)
        write(done)
    return done


def remove_dir(spark: SparkSession, path: str) -> None:
    """Delete a work folder; only for folders that the calling function has itself just made."""
    fs, target = _file_system(spark, path)
    fs.delete(target, True)


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a job wrote to `path` as Parquet; no rows if it had nothing to write."""
    try:
        return spark.read.schema(schema).parquet(path).select(*schema.names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared folder and read it back, so that several steps can read it without computing it again."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
