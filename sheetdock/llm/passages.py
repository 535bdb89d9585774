"""Candidate search and span removal shared by the two substring deduplication methods.

Shuffling every window would move many times the size of the corpus. Instead, each window is keyed
by its anchor (minimizer), the shorter n-gram in it with the smallest hash, so equal windows have
equal anchors. Adjacent windows usually share an anchor and are grouped into a phrase. Only one hash
per phrase is shuffled, and phrases with a unique anchor can't be duplicates. The rest are merged
into candidate passages for exact comparison. This prefilter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.arrays import (
    PACK_SCHEMA,
    texts_to_bytes,
    hash_ngrams,
    hash_words,
    chunk_batches,
    pack_by_bucket,
    find_run_starts,
    split_words,
    unpack_records,
)
from sheetdock.llm.columns import row_key, text_or_empty
from sheetdock.llm.steps import Steps, bucket_count, store_result, sum_column
from sheetdock.session import session_settings

ANCHORS_PER_BUCKET = 1 << 20
ANCHORS_PER_BATCH = 1 << 19
HASH_CHUNK_SIZE = 1 << 16
MAX_DOC_ID = (1 << 63) - 1

# An anchor's bucket depends on its batch. If a lost task is retried with its rows in a different
# order, all tasks that read its original output must be retried too.
_CHECKSUM_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}
_ANCHOR_DTYPE = [
    ("anchor", "<u8"),
    ("doc", "<i8"),
    ("start", "<u4"),
    ("n", "u1"),
    ("repeats", "?"),
]
_CANDIDATE_DTYPE = [("doc", "<i8"), ("start", "<u4"), ("n", "u1")]


@dataclass(frozen=True)
class Phrases:
    """Runs of ``n`` windows from token ``start`` of text ``row``, anchored at ``anchor_at``."""

    row: np.ndarray
    start: np.ndarray
    n: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``length`` words or bytes, with anchors of ``anchor_length`` tokens."""

    length: int
    anchor_length: int
    of_words: bool

    def __post_init__(self):
        if not (self.anchor_length > 0 and 0 < self.choices < 256):
            raise ValueError("A window needs between 1 and 255 places for its anchor.")

    @property
    def choices(self) -> int:
        return self.length - self.anchor_length + 1

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of numeric tokens and the boundaries of each text within it."""
        if not self.of_words:
            return texts_to_bytes(texts)
        words, bounds = split_words(texts)
        return hash_words(words), bounds

    def split(self, text: bytes) -> list[bytes] | bytes:
        return text.split() if self.of_words else text

    def joined(self, segments: list[list[bytes]] | list[bytes]) -> bytes:
        if self.of_words:
            return b" ".join(b" ".join(segment) for segment in segments if segment)
        return b"".join(segments)

    def phrases(self, tokens: np.ndarray, bounds: np.ndarray) -> Phrases:
        starts, anchor_positions, anchors = (
            [np.empty(0, dtype)] for dtype in (int, int, np.uint64)
        )
        n_windows = max(len(tokens) - self.length + 1, 0)
        for offset in range(0, n_windows, HASH_CHUNK_SIZE):
            chunk = tokens[offset : offset + HASH_CHUNK_SIZE + self.length - 1]
            hashes = hash_ngrams(chunk, self.anchor_length)
            min_indices = _sliding_argmin(hashes, self.choices)
            run_starts = find_run_starts(min_indices)
            starts.append(offset + run_starts)
            anchor_positions.append(offset + min_indices[run_starts])
            anchors.append(hashes[min_indices[run_starts]])
        starts, anchor_positions, anchors = map(
            np.concatenate, (starts, anchor_positions, anchors)
        )

        # Assign each phrase to the text containing its anchor and drop windows that cross its bounds.
        row = np.searchsorted(bounds, anchor_positions, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], n_windows), bounds[row + 1] - self.length + 1
        )
        starts = np.maximum(starts, bounds[row])
        valid = np.flatnonzero(ends > starts)
        row, text_start = row[valid], bounds[row[valid]]
        n = (ends - starts)[valid]
        return Phrases(
            row,
            starts[valid] - text_start,
            n,
            anchor_positions[valid] - text_start,
            anchors[valid],
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes, leftmost on ties."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & index_mask).view(np.int64)


def _mark_duplicate_anchors(records: np.ndarray) -> np.ndarray:
    """Flag records with duplicate anchors in place and return one record index per anchor."""
    order = np.argsort(records["anchor"])
    group_starts = find_run_starts(records["anchor"][order])
    group_sizes = np.diff(group_starts, append=len(order))
    records["repeats"][order[np.repeat(group_sizes > 1, group_sizes)]] = True
    return order[group_starts]


def _partition_anchors(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Compute anchor records and assign them to shuffle buckets.

    To avoid skew from hot keys, only one record per anchor in each batch is bucketed by anchor.
    The others are already known to be duplicates and are bucketed by document.
    """

    def pack_records(record_arrays: list[np.ndarray]) -> pa.RecordBatch:
        records = np.concatenate(record_arrays)
        representatives = _mark_duplicate_anchors(records)
        buckets = records["doc"] % n_buckets
        buckets[representatives] = records["anchor"][representatives] % n_buckets
        # Duplicate rows produce identical records, so deduplicate them before the shuffle.
        others = np.delete(np.arange(len(records)), representatives)
        others = others[
            np.lexsort(
                [records["n"][others], records["start"][others], records["doc"][others]]
            )
        ]
        selected = np.delete(
            np.arange(len(records)), np.delete(others, find_run_starts(records[others]))
        )
        return pack_by_bucket(records[selected], buckets[selected])

    buffer = []
    for chunk in chunk_batches(batches, "text"):
        phrases = windows.phrases(*windows.tokens(chunk["text"]))
        records = np.zeros(len(phrases.row), _ANCHOR_DTYPE)
        records["anchor"], records["doc"] = (
            phrases.anchor,
            chunk["doc"].to_numpy()[phrases.row],
        )
        records["start"], records["n"] = phrases.start, phrases.n
        buffer.append(records)
        if sum(map(len, buffer)) >= ANCHORS_PER_BATCH:
            yield pack_records(buffer)
            buffer = []
    if buffer:
        yield pack_records(buffer)


def _route_repeated_phrases(packed: pa.Table, n_buckets: int) -> pa.Table:
    """Select a bucket's phrases with duplicate anchors and repartition them by document."""
    records = unpack_records(packed, np.dtype(_ANCHOR_DTYPE))
    _mark_duplicate_anchors(records)
    candidates = records[records["repeats"]][["doc", "start", "n"]].astype(
        _CANDIDATE_DTYPE
    )
    return pa.table(pack_by_bucket(candidates, candidates["doc"] % n_buckets))


def _build_candidate_spans(packed: pa.Table, windows: WindowConfig) -> pa.Table:
    """Merge each document's candidate phrases into maximal token spans."""
    candidates = unpack_records(packed, np.dtype(_CANDIDATE_DTYPE))
    docs, doc_indices = np.unique(candidates["doc"], return_inverse=True)
    # Put the document index in the upper 32 bits so one sort merges the spans of all documents.
    starts = (doc_indices << 32) + candidates["start"]
    starts, ends = _merge_intervals(
        starts, starts + candidates["n"] + (windows.length - 1)
    )
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    bounds = np.append(find_run_starts(starts >> 32), len(starts)).astype(np.int32)
    return pa.table({"doc": docs, "spans": pa.ListArray.from_arrays(bounds, spans)})


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals. Requires at least one interval."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]


def _iter_merged_spans(spans: pa.Array) -> Iterator[list[tuple[int, int]]]:
    """Yield each list of spans with overlapping or adjacent spans merged."""
    flat = spans.flatten()
    all_starts = flat.field("start").to_numpy()
    all_ends = flat.field("end").to_numpy()
    offset = 0
    for count in spans.value_lengths().fill_null(0).to_pylist():
        if not count:
            yield []
            continue
        starts, ends = _merge_intervals(
            all_starts[offset : offset + count], all_ends[offset : offset + count]
        )
        yield list(zip(starts.tolist(), ends.tolist()))
        offset += count


def _extract_passages(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        rows, offsets, lengths, contents = [], [], [], []
        texts = chunk["text"].to_pylist()
        for row, (text, spans) in enumerate(
            zip(texts, _iter_merged_spans(chunk["spans"]))
        ):
            tokens = windows.split(text)
            for start, end in spans:
                rows.append(row)
                offsets.append(start)
                lengths.append(end - start)
                contents.append(windows.joined([tokens[start:end]]))
        yield pa.record_batch(
            {
                "key": chunk["key"].take(pa.array(rows, pa.int32())),
                "offset": pa.array(offsets, pa.int32()),
                "length": pa.array(lengths, pa.int32()),
                "content": pa.array(contents, pa.binary()),
            }
        )


def find_candidate_passages(
    tables: Steps, docs: DataFrame, windows: WindowConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct passages that cover every repeated window, and their occurrences.

    Passages have a ``passage`` id, their ``content``, a ``copies`` count and the ``first_doc`` that
    contains them. Occurrences have the same columns except ``content``, plus the document's ``key``,
    its ``doc`` id (null ids sort last), and the passage's ``offset`` and ``length`` in tokens.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    texts = texts.withColumn("doc", F.xxhash64("key"))
    n_tokens = sum_column(texts, F.octet_length("text")) / (
        5 if windows.of_words else 1
    )
    n_buckets = bucket_count(
        tables.spark, 2 * n_tokens / (windows.choices + 1), ANCHORS_PER_BUCKET
    )

    partition_fn = partial(_partition_anchors, windows=windows, n_buckets=n_buckets)
    anchors = (
        texts.select("doc", "text")
        .mapInArrow(partition_fn, PACK_SCHEMA)
        .groupBy("bucket")
    )
    phrases = anchors.applyInArrow(
        lambda packed: _route_repeated_phrases(packed, n_buckets), PACK_SCHEMA
    )
    candidate_spans = phrases.groupBy("bucket").applyInArrow(
        lambda packed: _build_candidate_spans(packed, windows),
        "doc bigint, spans array<struct<start: int, end: int>>",
    )
    with session_settings(tables.spark, _CHECKSUM_RETRY_CONF):
        candidate_spans = tables.store(candidate_spans)

    candidates = texts.join(candidate_spans, "doc").select(
        "key", F.col("text").cast("binary"), "spans"
    )
    candidates = candidates.mapInArrow(
        partial(_extract_passages, windows=windows),
        "key struct<doc_id: bigint, text_hash: bigint>, offset int, length int, content binary",
    )
    doc = F.coalesce("key.doc_id", F.lit(MAX_DOC_ID))
    candidates = tables.store(
        candidates.withColumns({"doc": doc, "digest": F.unhex(F.sha2("content", 256))})
    )
    passages = candidates.groupBy("digest").agg(
        F.first("content").alias("content"),
        F.count("*").alias("copies"),
        F.min("doc").alias("first_doc"),
    )
    passages = tables.store_numbered(passages, "passage")
    occurrences = tables.store(
        candidates.drop("content")
        .join(passages.drop("content"), "digest")
        .drop("digest")
    )
    return passages.drop("digest"), occurrences


def _remove_spans(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        removed_spans, n_tokens, cleaned_texts = (
            list(_iter_merged_spans(chunk["spans"])),
            [],
            [],
        )
        for text, spans in zip(chunk["text"].to_pylist(), removed_spans):
            tokens = windows.split(text)
            bounds = [0, *(bound for span in spans for bound in span), len(tokens)]
            n_tokens.append(len(tokens))
            cleaned_texts.append(
                windows.joined([tokens[a:b] for a, b in zip(bounds[::2], bounds[1::2])])
            )
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_tokens": pa.array(n_tokens, pa.int64()),
                "n_removed": pa.array(
                    [sum(b - a for a, b in spans) for spans in removed_spans],
                    pa.int64(),
                ),
                "removed": pa.array(removed_spans, pa.list_(span_type)),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
        )


def remove_passages(
    docs: DataFrame,
    full_matches: DataFrame,
    partial_matches: DataFrame,
    windows: WindowConfig,
) -> DataFrame:
    """Remove ``full_matches`` entirely, and the ``start`` to ``end`` span of ``partial_matches``.

    Returns ``doc_id``, ``n_tokens``, ``n_removed``, the merged ``removed`` spans, and ``kept``.
    """
    full_matches = full_matches.withColumns({"start": F.lit(0), "end": F.col("length")})
    span = F.struct(
        *((F.col("offset") + F.col(bound)).alias(bound) for bound in ("start", "end"))
    )
    spans = full_matches.select("key", span.alias("span")).union(
        partial_matches.select("key", span)
    )
    spans = store_result(spans.groupBy("key").agg(F.collect_set("span").alias("spans")))
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    return (
        texts.join(spans, "key", "left")
        .select("key.doc_id", "text", "spans")
        .mapInArrow(
            partial(_remove_spans, windows=windows),
            "doc_id bigint, n_tokens bigint, n_removed bigint,"
            " removed array<struct<start: int, end: int>>, kept binary",
        )
    )
