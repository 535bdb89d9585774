"""Exact substring deduplication at the byte level, using a distributed suffix array.

The suffix array is sparse: it contains only suffixes that start at an anchor (see ``passages``),
each with the surrounding bytes covered by its windows. Suffixes are range-partitioned by prefix
using sampled splitters. Each bucket sorts its suffixes with multikey quicksort, which groups equal
anchors, and then sorts the windows around each shared anchor to find the earliest document for each
window. An anchor too frequent for one bucket is spread over several. A final small join compares
its windows across bucket boundaries, using one representative per bucket.

Splitters are stored in a table. Suffixes are routed to buckets through multiple levels of range
partitioning with bounded fan-out, so the fan-out caps the splitters per task at any corpus size.

"Earlier" means a smaller ``doc_id``. Null ids sort last, and rows that share an id are not
deduplicated against each other. Null text is treated as empty. A removed span may split a multibyte
character, so the remaining content is returned as bytes. Texts are never truncated, other columns
are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.arrays import (
    PACK_SCHEMA,
    chunk_batches,
    pack_by_bucket,
    find_run_starts,
    unpack_records,
)
from sheetdock.llm.passages import (
    MAX_DOC_ID,
    WindowConfig,
    find_candidate_passages,
    remove_passages,
)
from sheetdock.llm.steps import Steps, bucket_count, sum_column

SAMPLES_PER_BUCKET = 64
SUFFIXES_PER_BATCH = 1 << 17
FAN_OUT = 1 << 10
MATCHES_SCHEMA = "passage bigint, start int, end int, doc bigint, window binary"


def multikey_quicksort(
    rows: np.ndarray, groups: np.ndarray | None = None
) -> np.ndarray:
    """Return each byte row's rank: the number of rows that sort before it. Equal rows tie.

    Each partition is split three ways on the pivot's next eight bytes, and only the rows equal to
    the pivot advance to the following eight. All partitions at a level are split in one vectorized
    pass. If ``groups`` is given, it must be ascending, and rows are sorted within each group.
    """
    n = len(rows)
    keys = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view(">u8").astype(np.uint64)
    ranks = np.zeros(n, np.int64) if groups is None else np.searchsorted(groups, groups)
    # Each partition uses its last row as the pivot, so permuting the rows randomizes the pivots.
    active = np.random.default_rng(0).permutation(n)
    partition = ranks[active]
    depth = np.zeros(n, np.int64)
    pivots = np.empty(n, np.uint64)
    sizes = np.empty(3 * n, np.int64)
    while len(active):
        key = keys[active, depth]
        pivots[partition] = key
        pivot = pivots[partition]
        not_less, greater = key >= pivot, key > pivot
        subpartition = 3 * partition + not_less + greater
        sizes[3 * partition] = sizes[3 * partition + 1] = sizes[subpartition] = 0
        np.add.at(sizes, subpartition, 1)
        partition = (
            partition
            + not_less * sizes[3 * partition]
            + greater * sizes[3 * partition + 1]
        )
        ranks[active] = partition
        depth += not_less ^ greater
        unsorted = np.flatnonzero((sizes[subpartition] > 1) & (depth < keys.shape[1]))
        active = active[unsorted]
        partition = partition[unsorted]
        depth = depth[unsorted]
    return ranks


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}")[:, 0]


def _build_matches_table(
    suffixes: np.ndarray, starts, ends, window_bytes: np.ndarray | None = None
) -> pa.Table:
    """Build a table of matched spans from offsets relative to each suffix.

    If ``window_bytes`` is given, the rows are candidates that still need a cross-bucket comparison.
    """
    windows = (
        [None] * len(suffixes)
        if window_bytes is None
        else [window.tobytes() for window in window_bytes]
    )
    return pa.table(
        {
            "passage": suffixes["passage"].astype(np.int64),
            "start": (suffixes["at"] + starts).astype(np.int32),
            "end": (suffixes["at"] + ends).astype(np.int32),
            "doc": suffixes["doc"],
            "window": pa.array(windows, pa.binary()),
        }
    )


@dataclass(frozen=True)
class _SuffixSorter:
    """Extracts, partitions and sorts fixed-width suffix records.

    A record's ``text`` field holds the suffix's leading bytes, the bytes preceding it, and two
    offsets into those preceding bytes: the starts of the first and last window it anchors. Bytes
    outside these windows are zeroed.
    """

    windows: WindowConfig

    @property
    def reach(self) -> int:
        return self.windows.choices - 1

    @property
    def dtype(self) -> np.dtype:
        text_field = ("text", "u1", (self.windows.length + self.reach + 2,))
        return np.dtype([text_field, ("passage", ">i8"), ("at", ">i4"), ("doc", "<i8")])

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        length, lookback = self.windows.length, self.reach
        column = np.roll(np.arange(lookback + length), -lookback)
        offset = np.arange(lookback + 1)[:, None]
        start_mask = column >= offset
        end_mask = column < offset + length
        for chunk in chunk_batches(batches, "content"):
            data, bounds = self.windows.tokens(chunk["content"])
            phrases = self.windows.phrases(data, bounds)
            context = sliding_window_view(
                np.pad(data, (lookback, length)), lookback + length
            )
            context = np.roll(
                context[bounds[phrases.row] + phrases.anchor_at], -lookback, axis=1
            )
            first = lookback - (phrases.anchor_at - phrases.start)
            last = first + phrases.n - 1
            suffixes = np.empty(len(first), self.dtype)
            suffixes["text"][:, :-2] = context * (start_mask[first] & end_mask[last])
            suffixes["text"][:, -2], suffixes["text"][:, -1] = first, last
            suffixes["passage"] = chunk["passage"].to_numpy()[phrases.row]
            suffixes["at"] = phrases.anchor_at
            suffixes["doc"] = chunk["first_doc"].to_numpy()[phrases.row]
            yield suffixes

    def keys(self, suffixes: np.ndarray) -> np.ndarray:
        """Return sort keys of text then position, so splitters can separate equal suffixes."""
        return suffixes.view(np.uint8).reshape(-1, self.dtype.itemsize)[:, :-8]

    def sample(
        self, batches: Iterator[pa.RecordBatch], fraction: float
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for suffixes in self.suffixes(batches):
            sampled_keys = self.keys(suffixes[rng.random(len(suffixes)) < fraction])
            yield pa.record_batch(
                {"key": pa.array([key.tobytes() for key in sampled_keys], pa.binary())}
            )

    def sorted_keys(self, keys: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(sorted(keys)), np.uint8).reshape(
            -1, self.dtype.itemsize - 8
        )

    def range_of(self, suffixes: np.ndarray, splitters: list[bytes]) -> np.ndarray:
        sorted_splitters = _as_byte_strings(self.sorted_keys(splitters))
        return np.searchsorted(sorted_splitters, _as_byte_strings(self.keys(suffixes)))

    def send(
        self, batches: Iterator[pa.RecordBatch], splitters: list[bytes], width: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack suffixes into ranges of ``width`` buckets, each keyed by its first bucket."""

        def pack_suffixes(chunks: list[np.ndarray]) -> pa.RecordBatch:
            suffixes = np.concatenate(chunks, dtype=self.dtype)
            return pack_by_bucket(suffixes, width * self.range_of(suffixes, splitters))

        buffer = []
        for suffixes in self.suffixes(batches):
            buffer.append(suffixes)
            if sum(map(len, buffer)) >= SUFFIXES_PER_BATCH:
                yield pack_suffixes(buffer)
                buffer = []
        if buffer:
            yield pack_suffixes(buffer)

    def send_on(
        self, packs: pa.Table, inner_splitters: pa.Table, width: int
    ) -> pa.Table:
        """Repack a subset of one range's suffixes into subranges of ``width`` buckets."""
        suffixes = unpack_records(packs, self.dtype)
        splitters = inner_splitters["keys"].combine_chunks().flatten().to_pylist()
        range_starts = np.repeat(packs["bucket"].to_numpy(), packs["count"].to_numpy())
        buckets = range_starts + width * self.range_of(suffixes, splitters)
        return pa.Table.from_batches([pack_by_bucket(suffixes, buckets)])

    def compare(self, packs: pa.Table, splitters: pa.Table) -> pa.Table:
        """Sort the bucket bounded by ``splitters`` and return spans found in earlier documents."""
        length, lookback = self.windows.length, self.reach
        suffixes = unpack_records(packs, self.dtype)
        if not len(suffixes):
            return _build_matches_table(suffixes, 0, 0)
        ranks = multikey_quicksort(suffixes["text"])
        order = np.argsort(ranks)
        suffixes = suffixes[order]
        run_starts = find_run_starts(ranks[order])
        first, last = suffixes["text"][:, -2:].T.astype(np.int64) - lookback

        # Among equal suffixes, all except those from the earliest document are full duplicates.
        min_doc_ids = np.minimum.reduceat(suffixes["doc"], run_starts)
        is_duplicate = suffixes["doc"] > np.repeat(
            min_doc_ids, np.diff(run_starts, append=len(suffixes))
        )
        matches = [
            _build_matches_table(
                suffixes[is_duplicate], first[is_duplicate], last[is_duplicate] + length
            )
        ]
        suffixes = suffixes[~is_duplicate]
        first = first[~is_duplicate]
        last = last[~is_duplicate]

        anchor_slice = slice(self.windows.anchor_length)
        anchors = _as_byte_strings(suffixes["text"][:, anchor_slice])
        boundary_anchors = _as_byte_strings(
            self.sorted_keys(splitters["key"].to_pylist())[:, anchor_slice]
        )
        on_boundary = np.isin(anchors, boundary_anchors)
        run_starts = find_run_starts(anchors)
        run_lengths = np.diff(run_starts, append=len(anchors))
        doc_ids = suffixes["doc"]
        in_multiple_docs = np.minimum.reduceat(
            doc_ids, run_starts
        ) < np.maximum.reduceat(doc_ids, run_starts)
        is_candidate = np.repeat(in_multiple_docs, run_lengths) | on_boundary
        groups = np.repeat(run_starts, run_lengths)

        context = np.roll(suffixes["text"][:, :-2], lookback, axis=1)
        starts = np.ones(len(suffixes), np.int64)
        ends = np.zeros(len(suffixes), np.int64)
        for shift in range(-lookback, 1):
            rows = np.flatnonzero(is_candidate & (first <= shift) & (shift <= last))
            window_bytes = context[rows, lookback + shift : lookback + shift + length]
            ranks = multikey_quicksort(window_bytes, groups[rows])
            min_doc_ids = np.full(len(rows), MAX_DOC_ID)
            np.minimum.at(min_doc_ids, ranks, doc_ids[rows])
            seen = min_doc_ids[ranks] < doc_ids[rows]
            # All windows of a suffix overlap, so its duplicate windows merge into a single span.
            starts[rows[seen]] = np.minimum(starts[rows[seen]], shift)
            ends[rows[seen]] = shift + length
            unresolved = ~seen & on_boundary[rows]
            matches.append(
                _build_matches_table(
                    suffixes[rows[unresolved]],
                    shift,
                    shift + length,
                    window_bytes[unresolved],
                )
            )
        has_match = starts <= 0
        return pa.concat_tables(
            [
                *matches,
                _build_matches_table(
                    suffixes[has_match], starts[has_match], ends[has_match]
                ),
            ]
        )


def _sample_splitters(
    tables: Steps, passages: DataFrame, sorter: _SuffixSorter, suffixes_per_bucket: int
) -> DataFrame:
    """Sample an exclusive lower-bound ``key`` for each ``bucket``, starting from bucket 1."""
    n_suffixes = (
        2
        * sum_column(passages, F.octet_length("content"))
        / (sorter.windows.choices + 1)
    )
    n_buckets = bucket_count(passages.sparkSession, n_suffixes, suffixes_per_bucket)
    fraction = SAMPLES_PER_BUCKET * n_buckets / max(n_suffixes, 1)
    sample = tables.store(
        passages.mapInArrow(
            lambda batches: sorter.sample(batches, fraction), "key binary"
        )
    )
    partitioned = sample.repartitionByRange(n_buckets, "key")
    max_keys = partitioned.groupBy(F.spark_partition_id()).agg(
        F.max("key").alias("key")
    )
    numbered = tables.running_total(
        tables.store(max_keys.selectExpr("key", "1 AS one")), "one", ["key"]
    )
    return tables.store(numbered.selectExpr("int(total) AS bucket", "key"))


def _refine_partitions(
    packed: DataFrame,
    splitters: DataFrame,
    sorter: _SuffixSorter,
    parent_width: int,
    child_width: int,
) -> DataFrame:
    """Repartition suffixes from ranges of ``parent_width`` buckets into ranges of ``child_width``.

    Each range is salted into one group per bucket, and its splitters are replicated to every group.
    """
    inner_splitters = (
        splitters.where(f"bucket % {child_width} = 0 AND bucket % {parent_width} != 0")
        .groupBy(F.expr(f"bucket - bucket % {parent_width}").alias("bucket"))
        .agg(F.collect_list("key").alias("keys"))
        .withColumn("share", F.expr(f"explode(sequence(0, {parent_width - 1}))"))
    )
    salted = packed.withColumn("share", F.pmod(F.hash("pack"), F.lit(parent_width)))
    cogrouped = salted.groupBy("bucket", "share").cogroup(
        inner_splitters.groupBy("bucket", "share")
    )
    return cogrouped.applyInArrow(
        lambda packs, keys: sorter.send_on(packs, keys, child_width), PACK_SCHEMA
    )


def _range_partition_suffixes(
    passages: DataFrame, splitters: DataFrame, sorter: _SuffixSorter, fan_out: int
) -> DataFrame:
    """Pack suffixes by ``bucket``, collecting fewer than ``fan_out`` splitters to the driver."""
    n_buckets = splitters.count() + 1
    levels = max(1, math.ceil(math.log(n_buckets, fan_out)))
    fan_out = min(fan_out, math.ceil(n_buckets ** (1 / levels)))
    widths = [fan_out**level for level in reversed(range(levels))]
    top_splitters = [
        key
        for (key,) in splitters.where(f"bucket % {widths[0]} = 0")
        .select("key")
        .collect()
    ]
    packed = passages.mapInArrow(
        lambda batches: sorter.send(batches, top_splitters, widths[0]), PACK_SCHEMA
    )
    for parent_width, child_width in pairwise(widths):
        packed = _refine_partitions(
            packed, splitters, sorter, parent_width, child_width
        )
    return packed


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 50,
    suffixes_per_bucket: int = 1 << 17,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of at least ``length`` bytes that also occurs in an earlier document.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` byte spans and the ``kept``
    bytes. Each task sorts about ``suffixes_per_bucket`` suffixes at a time and routes suffixes to
    at most ``fan_out`` ranges.
    """
    windows = WindowConfig(length, max(1, length // 2, length - 200), of_words=False)
    sorter = _SuffixSorter(windows)
    with Steps(docs.sparkSession) as tables:
        passages, occurrences = find_candidate_passages(tables, docs, windows)
        passages = passages.select("passage", "first_doc", "content")
        splitters = _sample_splitters(tables, passages, sorter, suffixes_per_bucket)
        packed = _range_partition_suffixes(passages, splitters, sorter, fan_out)
        boundaries = splitters.selectExpr(
            "explode(array(bucket - 1, bucket)) AS bucket", "key"
        )
        buckets = packed.groupBy("bucket").cogroup(boundaries.groupBy("bucket"))
        matches = tables.store(
            buckets.applyInArrow(
                lambda packs, keys: sorter.compare(packs, keys), MATCHES_SCHEMA
            )
        )

        unresolved = matches.where(F.col("window").isNotNull())
        earliest_docs = tables.store(
            unresolved.groupBy("window").agg(F.min("doc").alias("earliest"))
        )
        cross_bucket_matches = unresolved.join(earliest_docs, "window").where(
            "doc > earliest"
        )
        span_cols = ["passage", "start", "end"]
        duplicate_spans = (
            matches.where(F.col("window").isNull())
            .select(*span_cols)
            .union(cross_bucket_matches.select(*span_cols))
        )
        partial_duplicates = occurrences.where("doc = first_doc").join(
            duplicate_spans, "passage"
        )
        deduplicated = remove_passages(
            docs, occurrences.where("doc > first_doc"), partial_duplicates, windows
        )
    return deduplicated.withColumnRenamed("n_tokens", "n_bytes")
