"""File stores for listing and reading delivered files.

A store supports two operations. ``listing`` returns file metadata (``file_id``, ``folder``,
``file_name``, ``modified_at`` and ``length``), and ``fetch`` adds ``content`` to the files
selected from that listing. Selecting files therefore never shuffles their content, and fetching
shuffles only the content of the selected files, at most once.
"""

from __future__ import annotations

import math
import os
import sys
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager, suppress
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Protocol
from urllib.parse import urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.operators.bloom import BloomFilter
from sheetdock.scratch import resolve_hadoop_path
from sheetdock.session import session_settings
from sheetdock.sources.paging import PagedLister, list_by_ranges

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_COLUMNS = ("file_id", "folder", "file_name", "modified_at", "length")
_ENTRY_SCHEMA = "folder string, file_name string, millis bigint, length bigint"
_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 32 << 20
# Decoding 1 MB of compressed workbooks takes about one second on one core.
_BYTES_PER_TASK = 1 << 20
_TASKS_PER_CORE = 4
# Replica counts for hot files are broadcast per hash slot, which bounds the broadcast size.
_NUM_SLOTS = 1 << 20
_REQUESTS_PER_REPLICA = 8
_MAX_REPLICAS = 4096


class FileStore(Protocol):
    key: tuple[str, ...]
    """The listing columns required by ``fetch``."""

    tie_break: str
    """SQL over the listing that breaks timestamp ties; the smaller value is treated as newer."""

    def listing(self, folders: DataFrame) -> DataFrame:
        """List the files directly under each ``folder`` in ``folders``; may include others."""

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Add ``content`` to rows containing a file's ``key``, distributed evenly across tasks.

        ``requests`` may be evaluated twice. Feeds that share a hot file are also distributed.
        """


def _estimate_task_count(
    spark: SparkSession, compressed_bytes: int | None = None
) -> int:
    """Estimate the decode task count. AQE assumes cheap rows and would create too few tasks."""
    cores = spark.sparkContext.defaultParallelism
    max_tasks = max(
        _TASKS_PER_CORE * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    if compressed_bytes is None:
        return max_tasks
    waves = math.ceil(compressed_bytes / (cores * _BYTES_PER_TASK))
    return min(max(waves, 1) * cores, max_tasks)


def _get_id_columns(requests: DataFrame) -> list[str]:
    return [name for name in ("file_id", "feed_id") if name in requests.columns]


def _estimate_decode_tasks(contents: DataFrame) -> int:
    size_bytes = contents._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return _estimate_task_count(contents.sparkSession, int(str(size_bytes)))


def fetch_contents(requests: DataFrame, contents: DataFrame, key: str) -> DataFrame:
    """Join each request to its file ``content`` on ``key``, distributed evenly across tasks.

    A Bloom filter on the requested keys drops nearly all other files during the scan, and the
    rest are shuffled once. Hot files are replicated and their requests salted to avoid skew.
    """
    request_counts = requests.groupBy(key).count()
    num_keys, max_requests = request_counts.agg(
        F.count("*"), F.expr("nvl(max(count), 0)")
    ).first()
    files = BloomFilter.of(requests, key, num_keys).sieve(
        contents.select(key, "content"), key
    )
    join_keys = [key]
    if max_requests > _REQUESTS_PER_REPLICA:
        slot = F.pmod(F.xxhash64(key), F.lit(_NUM_SLOTS)).alias("_slot")
        num_replicas = F.least(
            F.ceil(F.max("count") / _REQUESTS_PER_REPLICA), F.lit(_MAX_REPLICAS)
        )
        hot_slots = (
            request_counts.where(f"count > {_REQUESTS_PER_REPLICA}")
            .groupBy(slot)
            .agg(num_replicas.alias("_n"))
        )

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_replica_counts = df.select("*", slot).join(
                F.broadcast(hot_slots), "_slot", "left"
            )
            return with_replica_counts.select(*df.columns, salt.alias("_copy"))

        requests = add_salt(
            requests,
            F.pmod(F.xxhash64(*_get_id_columns(requests)), F.expr("nvl(_n, 1)")),
        )
        files = add_salt(files, F.expr("explode(sequence(0, nvl(_n, 1) - 1))"))
        join_keys = [key, "_copy"]
    num_tasks = _estimate_decode_tasks(contents)
    partitioned_requests = requests.repartition(num_tasks, *join_keys).hint(
        "shuffle_hash"
    )
    return partitioned_requests.join(
        files.repartition(num_tasks, *join_keys), join_keys
    ).drop("_copy")


def repartition_selected_files(
    files: DataFrame, selected_files: DataFrame
) -> DataFrame:
    """Filter stored ``files`` to those in ``selected_files`` and repartition them evenly.

    Both inputs need ``feed_id`` and ``file_id``. ``selected_files`` must be unique on that key
    and include ``length``; it is evaluated three times.
    """
    num_selected, total_bytes = selected_files.agg(
        F.count("*"), F.expr("nvl(sum(length), 0)")
    ).first()
    join_key = F.expr(
        "struct(bigint(feed_id) AS feed_id, bigint(file_id) AS file_id) AS _pick"
    )
    keys = selected_files.select(join_key)
    num_tasks = _estimate_task_count(files.sparkSession, total_bytes)
    prefiltered = BloomFilter.of(keys, "_pick", num_selected).sieve(
        files.select("*", join_key), "_pick"
    )
    keys = keys.repartition(num_tasks, "_pick").hint("shuffle_hash")
    # Avoid a semi join: Spark would push it below the filter and shuffle every file's content.
    return (
        prefiltered.repartition(num_tasks, "_pick")
        .join(keys, "_pick")
        .select(*files.columns)
    )


def decode_scan_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that splits file scans into enough partitions for decoding."""
    return session_settings(
        spark, {"spark.sql.files.minPartitionNum": str(_estimate_task_count(spark))}
    )


def _file_id_hash():
    return F.xxhash64("folder", "file_name", "modified_at", "length")


@dataclass(frozen=True)
class FileTable:
    """Files stored as rows of ``file_id``, ``folder``, ``file_name``, ``modified_at``, ``content``.

    If ``length`` and ``digest`` columns are also present, listing doesn't read the file content.
    """

    files: DataFrame
    tie_break: str = "file_name"
    key = ("file_id",)

    @classmethod
    def of_archive(cls, archive_files: DataFrame) -> FileTable:
        """Create a file table from archived copies, using ``archive_id`` as the ``file_id``."""
        return cls(archive_files.withColumnRenamed("archive_id", "file_id"))

    @classmethod
    def from_path(cls, spark: SparkSession, path: str, pattern: str = "*") -> FileTable:
        """Load files under ``path`` whose names match a glob, using Spark's ``binaryFile`` source.

        Returns an empty table if the path does not exist.
        """
        file_system, location = resolve_hadoop_path(spark, path)
        paths = [path] if file_system.globStatus(location) else []
        reader = spark.read.format("binaryFile")
        files = reader.load(
            paths, pathGlobFilter=pattern, recursiveFileLookup=True
        ).selectExpr(
            r"regexp_replace(path, r'\A\w+:(//[^/]*)?|/[^/]*\z', '') AS folder",
            "substring_index(path, '/', -1) AS file_name",
            "modificationTime AS modified_at",
            "length",
            "content",
        )
        return cls(files.withColumn("file_id", _file_id_hash()))

    def with_length(self) -> DataFrame:
        """Return the files with a ``length`` column holding their size in bytes."""
        if "length" in self.files.columns:
            return self.files
        return self.files.withColumn("length", F.length("content").cast("bigint"))

    def listing(
        self, folders: DataFrame | None = None, digests: bool = False
    ) -> DataFrame:
        """List all files in one pass, including SHA-256 content digests if ``digests`` is set."""
        digest_expr = (
            "digest"
            if "digest" in self.files.columns
            else "sha2(content, 256) AS digest"
        )
        return self.with_length().selectExpr(
            *LISTING_COLUMNS, *([digest_expr] if digests else [])
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        return fetch_contents(requests, self.files, "file_id")

    def spread(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        """Repartition ``df`` into the number of tasks needed to decode this table's files."""
        return df.repartition(_estimate_decode_tasks(self.files), *partition_columns)


@dataclass(frozen=True)
class FolderTree:
    """Files under ``root``: a mounted path, or an ``hdfs://``, ``s3://`` or ``gs://`` URI.

    Executors list the folders and read the selected files, so no single node holds the listing.
    Missing or inaccessible folders are treated as empty. ``file_id`` is a hash of the file's path,
    modification time and size. If ``pages`` is set, large remote folders are listed in parallel
    (see :mod:`sheetdock.sources.paging`); otherwise each folder is listed by a single task.
    """

    root: str = "/"
    tasks: int | None = None
    pages: PagedLister | None = None
    key = LISTING_COLUMNS
    tie_break = "file_name"

    def _spread(self, df: DataFrame, *partition_columns: str) -> DataFrame:
        return df.repartition(
            self.tasks or _estimate_task_count(df.sparkSession), *partition_columns
        )

    def listing(self, folders: DataFrame) -> DataFrame:
        """List files in ``folders``. Object stores list mtimes and sizes with names. Mounted disks
        need a stat call per file, so names are repartitioned first to parallelize large folders.
        """
        folders = self._spread(folders.select("folder").distinct(), "folder")
        if self.pages:
            num_tasks = self.tasks or _estimate_task_count(folders.sparkSession)
            entries = list_by_ranges(folders, self.root, self.pages, num_tasks)
        elif urlparse(self.root).scheme in ("", "file"):
            file_names = folders.mapInArrow(
                partial(_list_file_names, self.root), "folder string, file_name string"
            )
            file_names = self._spread(file_names, "folder", "file_name")
            entries = file_names.mapInArrow(
                partial(_stat_files, self.root), _ENTRY_SCHEMA
            )
        else:
            entries = folders.mapInArrow(
                partial(_list_folders, self.root), _ENTRY_SCHEMA
            )
        with_mtime = entries.withColumn("modified_at", F.timestamp_millis("millis"))
        return with_mtime.withColumn("file_id", _file_id_hash()).select(
            *LISTING_COLUMNS
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Read the files. ``content`` is null for files deleted or modified since listing."""
        repartitioned = self._spread(requests, *_get_id_columns(requests))
        with_millis = repartitioned.withColumn("millis", F.unix_millis("modified_at"))
        schema = f"{with_millis.schema.toDDL()}, content binary"
        return with_millis.mapInArrow(partial(_read_files, self.root), schema).drop(
            "millis"
        )


def _open_root(root: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return file_system, path.rstrip("/")


def _iter_folder_paths(
    base: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for folder in batch["folder"].to_pylist():
            yield folder, f"{base}/{folder.lstrip('/')}"


def _batch_entries(
    entries: Iterable[tuple[str, fs.FileInfo]],
) -> Iterator[pa.RecordBatch]:
    files = (
        (folder, entry.base_name, entry.mtime_ns // 10**6, entry.size)
        for folder, entry in entries
        if entry.is_file
    )
    for chunk in batched(files, _FILES_PER_BATCH):
        yield pa.record_batch(
            list(zip(*chunk)), ["folder", "file_name", "millis", "length"]
        )


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = _open_root(root)

    def iter_entries() -> Iterator[tuple[str, fs.FileInfo]]:
        for folder, path in _iter_folder_paths(base, batches):
            with suppress(FileNotFoundError, PermissionError):
                if file_system.get_file_info(path).type == fs.FileType.Directory:
                    entries = file_system.get_file_info(
                        fs.FileSelector(path, allow_not_found=True)
                    )
                    yield from ((folder, entry) for entry in entries)

    return _batch_entries(iter_entries())


def _list_file_names(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of entry names from mounted folders without a stat call per file."""
    file_system, base = _open_root(root)

    def iter_names() -> Iterator[tuple[str, str]]:
        for folder, path in _iter_folder_paths(base, batches):
            with suppress(FileNotFoundError, PermissionError):
                if file_system.get_file_info(path).type == fs.FileType.Directory:
                    with os.scandir(path) as entries:
                        yield from ((folder, entry.name) for entry in entries)

    for chunk in batched(iter_names(), _FILES_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), ["folder", "file_name"])


def _stat_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add modification time and size to each name, skipping deleted and non-file entries."""
    file_system, base = _open_root(root)

    def iter_entries() -> Iterator[tuple[str, fs.FileInfo]]:
        for batch in batches:
            for folder, name in zip(
                batch["folder"].to_pylist(), batch["file_name"].to_pylist()
            ):
                with suppress(PermissionError):
                    yield folder, file_system.get_file_info(
                        f"{base}/{folder.strip('/')}/{name}"
                    )

    return _batch_entries(iter_entries())


def _read_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base = _open_root(root)

    def read_if_unchanged(
        folder: str, file_name: str, millis: int, length: int
    ) -> bytes | None:
        path = f"{base}/{folder.strip('/')}/{file_name}"
        try:
            with file_system.open_input_stream(path, compression=None) as stream:
                content = stream.read()
        except (FileNotFoundError, PermissionError):
            return None
        info = file_system.get_file_info(path)
        is_unchanged = (
            info.is_file and info.mtime_ns // 10**6 == millis and len(content) == length
        )
        return content if is_unchanged else None

    for batch in batches:
        entries = batch.select(["folder", "file_name", "millis", "length"]).to_pylist()
        contents, buffered_bytes = [], 0
        for end, entry in enumerate(entries, 1):
            contents.append(read_if_unchanged(**entry))
            buffered_bytes += entry["length"]
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(entries):
                rows = batch.slice(end - len(contents), len(contents))
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
