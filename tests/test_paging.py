"""Tests for paginated file listing by name range, using fake responses and synthetic names."""

import io
import json
import random
import sys
from bisect import bisect_right
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import pairwise
from types import SimpleNamespace
from urllib.error import HTTPError
from urllib.parse import parse_qsl, unquote, urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from sheetdock import FolderTree
from sheetdock.sources.paging import (
    S3Pages,
    WebHdfsLister,
    compute_split_points,
    list_by_ranges,
)
from tests.compare import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 50
RNG = random.Random(1)
FILE_NAMES_BY_SCHEME = {
    "numbered": [f"customer_profit_{n:07}.xlsx" for n in range(30_000)],
    "dated": [
        f"profit_{country}_2023-{month:02}-{day:02}_{n}.xlsx"
        for country in ("BR", "DE", "IN")
        for month in range(1, 13)
        for day in range(1, 29)
        for n in range(30)
    ],
    "random": [f"{RNG.getrandbits(64):x}.xlsx" for _ in range(30_000)],
    "odd": {
        "".join(RNG.choices("1 é#?%+ￜ😀", k=RNG.randint(1, 7))) for _ in range(60_000)
    },
}


class ClientError(Exception):
    def __init__(self, code: str):
        self.response = {"Error": {"Code": code}}


@dataclass
class FakeS3Bucket:
    """Fake S3 client that paginates over sorted keys. Each object's size is its key length."""

    keys: list[str]
    fails_at_first: bool = False
    exceptions = SimpleNamespace(ClientError=ClientError)

    def list_objects_v2(self, **request):
        prefix = request["Prefix"]
        token = request.get("ContinuationToken")
        if prefix in ("AccessDenied/", "SlowDown/"):
            raise ClientError(prefix[:-1])
        if token and self.fails_at_first and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        start = bisect_right(self.keys, token or request["StartAfter"])
        keys = [
            key
            for key in self.keys[start : start + PAGE_SIZE]
            if key.startswith(prefix)
        ]
        files = [
            {
                "Key": key,
                "Size": len(key),
                "LastModified": datetime.fromtimestamp(60, UTC),
            }
            for key in keys
            if request["Delimiter"] not in key.removeprefix(prefix)
        ]
        continuation = (
            {"NextContinuationToken": keys[-1]} if len(keys) == PAGE_SIZE else {}
        )
        return {
            "IsTruncated": bool(continuation),
            **continuation,
            **({"Contents": files} if files else {}),
        }


def make_s3_pages(keys, fail_first_attempt=False) -> S3Pages:
    bucket = FakeS3Bucket(sorted(keys), fail_first_attempt)
    return S3Pages(lambda: bucket)


@pytest.mark.parametrize("kind", FILE_NAMES_BY_SCHEME)
def test_large_folder_is_listed_in_parallel_in_few_iterations(table, kind):
    names = FILE_NAMES_BY_SCHEME[kind]
    lister = make_s3_pages(f"in/{name}" for name in names)
    listing = list_by_ranges(
        table("folder string", [("/in",)]), "s3://drop", lister, 16, 200
    )
    assert sorted(name for (name,) in listing.select("file_name").collect()) == sorted(
        names
    )

    # Each iteration writes to its own directory, with one file per task.
    rows_per_task = dict(listing.groupBy(F.input_file_name()).count().collect())
    assert max(rows_per_task.values()) < len(names) / 5
    assert len({path.rpartition("/")[0] for path in rows_per_task}) <= 8


def test_folder_listing_is_non_recursive_and_survives_task_retries(table):
    names = [f"{n}.xlsx" for n in range(120)]
    excluded_keys = [
        "top/in/",
        "top/in2/a.xlsx",
        *(f"top/in/5/{name}" for name in names),
    ]
    lister = make_s3_pages(
        [*excluded_keys, *(f"top/in/{name}" for name in names), "top/a#b?/c"], True
    )
    folders = table("folder string", [("/in",), ("/in",), ("a#b?/",), ("/absent",)])
    listing = FolderTree("s3a://drop/top/", 2, lister).listing(folders)
    assert_same_rows(
        listing.select("folder", "file_name", F.unix_seconds("modified_at"), "length"),
        [("a#b?/", "c", 60, 10), *(("/in", name, 60, 7 + len(name)) for name in names)],
    )
    assert FolderTree("s3://drop", 2, lister).listing(folders.limit(0)).isEmpty()


def test_initial_access_denied_returns_empty_but_other_errors_raise():
    assert list(make_s3_pages([]).files_after("s3://drop/AccessDenied", "")) == []
    for folder, start_after in ("SlowDown", ""), ("AccessDenied", "half-way.xlsx"):
        with pytest.raises(ClientError):
            list(make_s3_pages([]).files_after(f"s3://drop/{folder}", start_after))


def test_webhdfs_fetches_pages_lazily():
    names = sorted(f"é {n}+&.xlsx" for n in range(120))
    requests = []
    folders = names[PAGE_SIZE - 1 : 2 * PAGE_SIZE]

    def fake_urlopen(url, timeout):
        parts = urlsplit(url)
        query = dict(parse_qsl(parts.query))
        requests.append(query)
        if unquote(parts.path) != "/webhdfs/v1/drop/a#b":
            raise HTTPError(url, int(parts.path[-3:]), "", {}, None)
        remaining = names[bisect_right(names, query.get("startAfter", "")) :]
        file_statuses = [
            {"pathSuffix": name, "type": "DIRECTORY" if name in folders else "FILE"}
            | {"modificationTime": 5, "length": 7}
            for name in remaining[:PAGE_SIZE]
        ]
        page = {"partialListing": {"FileStatuses": {"FileStatus": file_statuses}}}
        page["remainingEntries"] = len(remaining[PAGE_SIZE:])
        return io.BytesIO(json.dumps({"DirectoryListing": page}).encode())

    lister = WebHdfsLister("http://names.example:9870/", "ann", fake_urlopen)
    files = lister.files_after("hdfs://cluster/drop/a#b", "")
    first = next(files)
    assert requests == [{"op": "LISTSTATUS_BATCH", "user.name": "ann"}]
    assert [first, *files] == [(name, 5, 7) for name in names if name not in folders]
    assert [
        *lister.files_after("hdfs:///404", ""),
        *lister.files_after("hdfs:///403", ""),
    ] == []
    with pytest.raises(HTTPError):
        list(lister.files_after("hdfs:///500", ""))


@given(st.sets(st.text(min_size=1), min_size=2), st.booleans())
def test_split_points_strictly_increase_within_remaining_range(names, is_unbounded):
    *listed, end = sorted(names)
    bounds = [
        listed[-1],
        *compute_split_points(listed, None if is_unbounded else end),
        *([] if is_unbounded else [end]),
    ]
    assert all(a < b for a, b in pairwise(bounds))
