"""Store intermediate results on shared cluster storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``; only a local session may lack one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sheetdock-"))
    return context.getCheckpointDir()


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique folder URI under the scratch root."""
    location = f"{get_scratch_root(spark)}/sheetdock-{purpose}-{uuid.uuid4().hex}"
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def new_scoped_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new folder URI, to be cleaned up by the enclosing :func:`scratch_scope`, if any."""
    folder = new_scratch_folder(spark, purpose)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return folder


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), into: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, in session ``into`` if given.

    Unlike a checkpoint, the table gives the join planner accurate size statistics and supports
    column and partition pruning downstream.
    """
    spark = into or rows.sparkSession
    folder = new_scoped_folder(spark, "rows")
    rows.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    tracked_folders: list[str] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            file_system, path = resolve_hadoop_path(spark, folder)
            file_system.delete(path, True)
