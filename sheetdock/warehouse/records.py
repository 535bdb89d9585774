"""Driver-side I/O for small files on any file system that Spark can access."""

from __future__ import annotations

import json
import threading
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from sheetdock.scratch import resolve_hadoop_path


def _resolve_raw_path(spark: SparkSession, location: str):
    """Resolve a path, bypassing local checksum files, which external edits would make stale."""
    file_system, path = resolve_hadoop_path(spark, location)
    if file_system.getUri().getScheme() == "file":
        [file_system] = file_system.getChildFileSystems() or [file_system]
    return file_system, path


def list_folder_names(spark: SparkSession, folder: str) -> list[str] | None:
    """Return the sorted entry names in a folder, or None if the folder doesn't exist."""
    file_system, path = _resolve_raw_path(spark, folder)
    if not file_system.isDirectory(path):
        return None
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    file_system, path = _resolve_raw_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(
    spark: SparkSession, location: str, text: str, overwrite: bool = False
) -> None:
    file_system, path = _resolve_raw_path(spark, location)
    with closing(file_system.create(path, overwrite)) as stream:
        stream.write(text.encode())


class RecordLog:
    """An append-only log of numbered JSON files. Records are immutable and written atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._lock = threading.Lock()

    def _names(self) -> list[str]:
        return [
            name
            for name in list_folder_names(self.spark, self.folder) or ()
            if name.endswith(".json")
        ]

    def _read(self, name: str) -> dict:
        return json.loads(read_text(self.spark, f"{self.folder}/{name}"))

    def all(self) -> list[dict]:
        return list(map(self._read, self._names()))

    def last(self) -> dict | None:
        return next(map(self._read, reversed(self._names())), None)

    def append(self, record: dict) -> None:
        temp_location = f"{self.folder}/_{uuid.uuid4().hex}"
        write_text(self.spark, temp_location, json.dumps(record) + "\n")
        file_system, temp_path = _resolve_raw_path(self.spark, temp_location)
        with self._lock:
            _, final_path = _resolve_raw_path(
                self.spark, f"{self.folder}/{len(self._names()):09}.json"
            )
            if not file_system.rename(temp_path, final_path):
                raise OSError(f"Another job is writing to {self.folder}.")
