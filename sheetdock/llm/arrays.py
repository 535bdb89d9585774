"""Array helpers for the tasks that work on batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The two multipliers of the SplitMix64 finaliser, and the golden ratio as an odd 64-bit number.
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` in ``column``."""
    for batch in batches:
        if batch.num_rows:
            chunk_ids = texts_to_bytes(batch.column(column))[1][:-1] // chunk_bytes
            starts = find_run_starts(chunk_ids)
            for start, end in zip(starts, [*starts[1:], batch.num_rows]):
                yield batch.slice(start, end - start)


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their n + 1 offsets. Assumes no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def bytes_to_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`texts_to_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as a flat array, and the n + 1 offsets of the texts in it."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(non_empty),
        lengths_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all pairs."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows between consecutive offsets in ``bounds``; an empty segment sums to zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIER_1
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIER_2
    return values ^ (values >> np.uint64(31))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, computed over 8-byte blocks."""
    data, bounds = texts_to_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = np.diff(bounds)
    n_blocks = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(np.zeros_like(n_blocks), n_blocks)
    remaining = np.repeat(lengths, n_blocks) - block_offsets
    excess_bits = (8 * (8 - np.minimum(remaining, 8))).astype(np.uint64)
    blocks = (
        uint64_view[np.repeat(bounds[:-1], n_blocks) + block_offsets] << excess_bits
    )
    return segment_sums(
        mix64(mix64(blocks) + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(n_blocks),
    )


def hash_ngrams(tokens: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash of each token n-gram, built from shorter n-grams by doubling."""
    if len(tokens) < n:
        return np.empty(0, np.uint64)
    tokens = tokens.astype(np.uint64, copy=False)
    hashes, span = tokens, 1
    for bit in bin(n)[3:]:
        multiplier = np.uint64(pow(int(GOLDEN_RATIO_64), span, 1 << 64))
        hashes = hashes[:-span] * multiplier + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_RATIO_64 + tokens[span:]
            span += 1
    return mix64(hashes)


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack small records into one compressed row of ``(bucket, count, pack)`` per bucket.

    Per-row shuffle overhead exceeds the size of these records, so they are shuffled in batches.
    """
    order = np.argsort(buckets, kind="stable")
    records, buckets = records[order], buckets[order]
    starts = find_run_starts(buckets)
    groups = np.split(records, starts[1:]) if len(records) else []
    packs = [
        pa.compress(
            b"".join(group[name].tobytes() for name in group.dtype.names), "zstd", True
        )
        for group in groups
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[starts], pa.int32()),
            "count": pa.array(map(len, groups), pa.int32()),
            "pack": pa.array(packs, pa.binary()),
        }
    )


PACK_SCHEMA = "bucket int, count int, pack binary"


def unpack_records(packs: pa.Table, dtype: np.dtype) -> np.ndarray:
    counts = packs["count"].to_numpy()
    records = np.empty(counts.sum(), dtype)
    for start, count, pack in zip(
        lengths_to_offsets(counts), counts.tolist(), packs["pack"]
    ):
        data = pa.decompress(pack.as_buffer(), count * dtype.itemsize, "zstd")
        offset = 0
        for name in dtype.names:
            records[name][start : start + count] = np.frombuffer(
                data, dtype[name], count, offset
            )
            offset += count * dtype[name].itemsize
    return records
