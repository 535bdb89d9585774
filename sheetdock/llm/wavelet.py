"""Wavelet matrix encoding and binary file format for a shard of token ids.

Ids are assigned codes by descending frequency, which keeps the upper bit planes sparse and
compressible. Plane 0 holds the most significant bit of every code. Each later plane holds the next
bit, after a stable partition of the codes by the previous bit (zeros first, then ones).

A file starts with a big-endian header: the magic bytes ``WMX1``, then the shard number and token
count (8 bytes each). Sections follow in this order: document ids, their null mask, document
offsets, the alphabet, and the bit planes. Each section holds its uncompressed and compressed sizes
(8 bytes each) and one Zstandard frame of little-endian values. The file ends with a line feed.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from sheetdock.llm.arrays import lengths_to_offsets

MAGIC_BYTES = b"WMX1"
HEADER_FORMAT = ">4sqq"
SECTION_FORMAT = ">qq"
# Codes are partitioned in blocks that fit in the CPU cache.
BLOCK_SIZE = 1 << 16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector packed into 64-bit words, with a lazily built rank/select index."""

    words: np.ndarray
    size: int

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8"), len(bits))

    @cached_property
    def ones_before_word(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))

    @property
    def n_zeros(self) -> int:
        return self.size - int(self.ones_before_word[-1])

    def all_bits(self) -> np.ndarray:
        return np.unpackbits(
            self.words.view(np.uint8), count=self.size, bitorder="little"
        ).view(bool)

    def bits_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def descend(self, positions: np.ndarray, bits: np.ndarray | bool) -> np.ndarray:
        """Map positions to the next plane, following the given bit values."""
        low_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        ones_before = self.ones_before_word[positions >> 6] + np.bitwise_count(
            self.words[positions >> 6] & low_mask
        )
        return np.where(bits, self.n_zeros + ones_before, positions - ones_before)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each 0-based k in ``ranks``."""
        prefix_counts = self.ones_before_word
        prefix_counts = (
            prefix_counts if bit else 64 * np.arange(len(prefix_counts)) - prefix_counts
        )
        word_index = np.searchsorted(prefix_counts, ranks, side="right") - 1
        word = self.words[word_index] if bit else ~self.words[word_index]
        remaining = ranks - prefix_counts[word_index]
        offset = np.zeros(len(ranks), np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            low_count = np.bitwise_count((word >> offset) & np.uint64((1 << width) - 1))
            in_upper = remaining >= low_count
            remaining = remaining - in_upper * low_count
            offset = offset + in_upper * np.uint64(width)
        return 64 * word_index + offset.astype(np.int64)


def _partition_by_bit(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (block, indices within the block, output slice) for a stable partition, zeros first."""
    offset = 0
    for mask in (~bits, bits):
        for start in range(0, len(bits), BLOCK_SIZE):
            block = slice(start, start + BLOCK_SIZE)
            indices = mask[block].nonzero()[0]
            yield block, indices, slice(offset, offset + len(indices))
            offset += len(indices)


@dataclass(frozen=True)
class WaveletMatrix:
    """A token id sequence that supports access, rank and select queries without decoding."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, token_ids: np.ndarray) -> WaveletMatrix:
        blocks = np.split(token_ids, range(BLOCK_SIZE, len(token_ids), BLOCK_SIZE))
        n_ids = int(token_ids.max(initial=0)) + 1
        counts = sum(np.bincount(block, minlength=n_ids) for block in blocks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        code_by_id = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        code_by_id[alphabet] = np.arange(len(alphabet))
        codes, planes = code_by_id[token_ids], []
        for level in reversed(range(max(1, (len(alphabet) - 1).bit_length()))):
            bits = codes & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            partitioned = np.empty_like(codes)
            for block, indices, destination in _partition_by_bit(bits):
                codes[block].take(indices, out=partitioned[destination], mode="clip")
            codes = partitioned
        return cls(alphabet.astype("<u4"), planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def decode(self) -> np.ndarray:
        """Decode all token ids by inverting each partition, from the last plane to the first."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self.planes)):
            partitioned, codes = codes, np.empty_like(codes)
            partitioned[plane.n_zeros :] |= 1 << level
            for block, indices, source in _partition_by_bit(plane.all_bits()):
                codes[block][indices] = partitioned[source]
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.bits_at(positions)
            codes = 2 * codes + bits
            positions = plane.descend(positions, bits)
        return self.alphabet[codes]

    def _path(self, token_id: int) -> list[tuple[BitPlane, bool]]:
        """Return the (plane, bit) pairs of the token's code, or an empty list if it is absent."""
        codes = np.flatnonzero(self.alphabet == token_id)
        bits = format(codes[0], f"0{len(self.planes)}b") if len(codes) else ""
        return [(plane, bit == "1") for plane, bit in zip(self.planes, bits)]

    def rank(self, token_id: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token_id`` before each position in ``ends``."""
        path = self._path(token_id)
        positions = np.append(ends, 0)
        for plane, bit in path:
            positions = plane.descend(positions, bit)
        return positions[:-1] - positions[-1] if path else np.zeros(len(ends), np.int64)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ascending order."""
        path = self._path(token_id)
        interval = np.array([0, len(self) if path else 0])
        for plane, bit in path:
            interval = plane.descend(interval, bit)
        positions = np.arange(*interval)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions


@dataclass(frozen=True)
class Shard:
    """An ordered batch of documents; document i spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    number: int
    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard, excluding the file's trailing line feed."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.bounds.astype("<i8"),
            self.tokens.alphabet,
            *(plane.words for plane in self.tokens.planes),
        ]
        parts = [struct.pack(HEADER_FORMAT, MAGIC_BYTES, self.number, len(self.tokens))]
        for section in sections:
            frame = pa.compress(section.tobytes(), "zstd", asbytes=True)
            parts += [struct.pack(SECTION_FORMAT, section.nbytes, len(frame)), frame]
        return b"".join(parts)

    @classmethod
    def from_bytes(cls, content: bytes | pa.Buffer) -> Shard:
        magic, shard_number, n_tokens = struct.unpack_from(HEADER_FORMAT, content)
        if magic != MAGIC_BYTES:
            raise ValueError("not a shard of tokens")
        sections = []
        offset = struct.calcsize(HEADER_FORMAT)
        while offset + struct.calcsize(SECTION_FORMAT) <= len(content):
            uncompressed_size, compressed_size = struct.unpack_from(
                SECTION_FORMAT, content, offset
            )
            offset += struct.calcsize(SECTION_FORMAT) + compressed_size
            sections.append(
                pa.decompress(
                    content[offset - compressed_size : offset],
                    uncompressed_size,
                    "zstd",
                )
            )
        doc_ids, null_mask, bounds, alphabet, *planes = sections
        planes = [BitPlane(np.frombuffer(plane, "<u8"), n_tokens) for plane in planes]
        return cls(
            shard_number,
            pa.array(
                np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
            ),
            np.frombuffer(bounds, "<i8"),
            WaveletMatrix(np.frombuffer(alphabet, "<u4"), planes),
        )
