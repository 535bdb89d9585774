"""List remote folders by name range, so that a large folder can be listed in parallel.

Object stores and HDFS return paginated listings, sorted by name and starting after any given name.
Each task reads a bounded number of names from a range. If more remain, it splits the remainder into
subranges, which Spark redistributes across tasks. Most folders need a single request; for a large
one, the number of iterations grows logarithmically with its size.

A folder's ranges have no overlaps or gaps, so a file that exists throughout the listing is listed
exactly once. Each iteration is materialized to the shared folder before the next begins.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import batched, islice, pairwise, takewhile
from os.path import commonprefix
from typing import IO, Any, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from sheetdock.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_RANGE = 20_000
_MAX_SPLIT_POINTS = 64
_ROWS_PER_BATCH = 10_000
_TIMEOUT_SECONDS = 120
# Each row is either a file or a pending range to list: after < name <= until.
_LISTING_SCHEMA = "folder string, file_name string, millis bigint, length bigint, after string, until string"
_LISTING_ARROW_SCHEMA = pa.schema(
    [
        ("folder", "string"),
        ("file_name", "string"),
        ("millis", "int64"),
        ("length", "int64"),
    ]
    + [("after", "string"), ("until", "string")]
)

# File name, modification time in milliseconds, and size in bytes.
FileEntry = tuple[str, int, int]


class PagedLister(Protocol):
    def files_after(self, folder_uri: str, after: str) -> Iterator[FileEntry]:
        """Yield the files directly in a folder whose names sort after ``after``, in code point order.

        Pages are fetched lazily. A missing or inaccessible folder is treated as empty.
        """


def _split_host_and_path(uri: str) -> tuple[str, str]:
    """Split a URI into host and path. Unlike in a web URL, ``?`` and ``#`` are literal characters."""
    host, _, path = uri.partition("://")[2].partition("/")
    return host, path.strip("/")


def _default_s3_client() -> Any:
    import boto3

    return boto3.client("s3")


@dataclass(frozen=True)
class S3Pages:
    """Paginated lister for S3-compatible stores. ``connect`` creates a ``boto3`` client in a task."""

    connect: Callable[[], Any] = _default_s3_client

    @cached_property
    def _client(self) -> Any:
        return self.connect()

    def files_after(self, folder_uri: str, after: str) -> Iterator[FileEntry]:
        bucket, path = _split_host_and_path(folder_uri)
        prefix = f"{path}/" if path else ""
        cursor = {"StartAfter": prefix + after}
        while cursor:
            try:
                page = self._client.list_objects_v2(
                    Bucket=bucket, Prefix=prefix, Delimiter="/", **cursor
                )
            except self._client.exceptions.ClientError as error:
                is_first_request = not after and "StartAfter" in cursor
                if (
                    is_first_request
                    and error.response["Error"]["Code"] == "AccessDenied"
                ):
                    return
                raise
            for item in page.get("Contents", ()):
                millis = round(item["LastModified"].timestamp() * 1000)
                yield item["Key"].removeprefix(prefix), millis, item["Size"]
            cursor = page["IsTruncated"] and {
                "ContinuationToken": page["NextContinuationToken"]
            }


@dataclass(frozen=True)
class WebHdfsLister:
    """Paginated lister for HDFS, using the NameNode's WebHDFS ``address``.

    A secured cluster needs an ``open_url`` that authenticates, instead of a plain ``user`` name.
    """

    address: str
    user: str | None = None
    open_url: Callable[..., IO[bytes]] = urlopen

    def files_after(self, folder_uri: str, after: str) -> Iterator[FileEntry]:
        folder_url = f"{self.address.rstrip('/')}/webhdfs/v1/{quote(_split_host_and_path(folder_uri)[1])}"
        auth_params = {"user.name": self.user} if self.user else {}
        while True:
            query = {"op": "LISTSTATUS_BATCH", "startAfter": after, **auth_params}
            url = f"{folder_url}?{urlencode(query, quote_via=quote)}"
            try:
                with self.open_url(url, timeout=_TIMEOUT_SECONDS) as response:
                    page = json.load(response)["DirectoryListing"]
            except HTTPError as error:
                if error.code == 404 or (error.code == 403 and not after):
                    return
                raise
            for item in page["partialListing"]["FileStatuses"]["FileStatus"]:
                # Listing a file path returns the file itself, with an empty pathSuffix.
                if (after := item["pathSuffix"]) and item["type"] == "FILE":
                    yield after, item["modificationTime"], item["length"]
            if not page["remainingEntries"]:
                return


def compute_split_points(names: Sequence[str], until: str | None) -> list[str]:
    """Return sorted split points for the range that starts after ``names`` and ends at ``until``.

    File names share long prefixes, so evenly spaced split points would give heavily skewed ranges.
    Names do tend to increment over a small alphabet, such as digits. The split points substitute
    each of those characters into the last name, at every position up to the first that varies.
    """
    alphabet = {
        next_name[len(commonprefix([name, next_name]))]
        for name, next_name in pairwise(names)
    }
    last = names[-1]
    prefix_len = len(commonprefix([names[0], names[-1]]))
    candidates = {
        last[:i] + character for i in range(prefix_len + 1) for character in alphabet
    }
    in_range = sorted(
        point
        for point in candidates
        if last < point and (until is None or point < until)
    )
    return in_range[:: math.ceil(len(in_range) / _MAX_SPLIT_POINTS) or 1]


def _list_ranges(
    pages: PagedLister,
    root: str,
    files_per_range: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def list_range(folder: str, after: str, until: str | None) -> Iterator[tuple]:
        entries = pages.files_after(
            f"{root.removesuffix('/')}/{folder.lstrip('/')}", after
        )
        in_range = takewhile(lambda file: until is None or file[0] <= until, entries)
        files = list(islice(in_range, files_per_range))
        yield from ((folder, *file, None, None) for file in files)
        if len(files) == files_per_range:
            names = [name for name, *_ in files]
            for subrange in pairwise(
                [names[-1], *compute_split_points(names, until), until]
            ):
                yield folder, None, None, None, *subrange

    rows = (
        row
        for batch in batches
        for record in batch.to_pylist()
        for row in list_range(**record)
    )
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), _LISTING_ARROW_SCHEMA)


def list_by_ranges(
    folders: DataFrame,
    root: str,
    pages: PagedLister,
    num_tasks: int,
    files_per_range: int = FILES_PER_RANGE,
) -> DataFrame:
    """Return ``folder``, ``file_name``, ``millis`` and ``length`` for each file in ``folders``.

    Folders must be distinct. No task holds more than ``files_per_range`` names of a folder at a time.
    """
    list_ranges = partial(_list_ranges, pages, root, files_per_range)
    ranges = folders.selectExpr("folder", "'' AS after", "string(NULL) AS until")
    file_dfs = []
    while True:
        listing = materialize(ranges.mapInArrow(list_ranges, _LISTING_SCHEMA))
        file_dfs.append(listing.where("file_name IS NOT NULL").drop("after", "until"))
        ranges = listing.where("after IS NOT NULL").select("folder", "after", "until")
        if ranges.isEmpty():
            return reduce(DataFrame.union, file_dfs)
        ranges = ranges.repartition(num_tasks, "folder", "after")
