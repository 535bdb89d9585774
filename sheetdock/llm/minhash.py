"""MinHash signatures and task-local near-duplicate matching within a block of documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from sheetdock.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    hash_ngrams,
    hash_words,
    chunk_batches,
    mix64,
    concat_ranges,
    find_run_starts,
    segment_sums,
    split_words,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings.

    Two texts are linked if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``miss`` is the false negative rate: the probability that a pair exactly at the threshold has
    too few matching signature coordinates. It is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 96
    miss: float = 1e-6

    @property
    def min_collisions(self) -> int:
        m, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(m, k) * p**k * (1 - p) ** (m - k) for k in range(m + 1)
        )
        return max(1, sum(probability <= self.miss for probability in binomial_cdf))

    @property
    def prefix_length(self) -> int:
        """Number of signature coordinates needed for prefix filtering.

        Under any ordering, signatures with at least ``min_collisions`` collisions have one within
        a prefix of this length.
        """
        return self.coordinates - self.min_collisions + 1

    def is_reached(self, intersection, union):
        """Check ``intersection / union >= threshold`` in exact arithmetic, on arrays or columns."""
        threshold = Fraction(str(self.threshold))
        return intersection * threshold.denominator >= union * threshold.numerator

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-empty text with fewer than ``shingle_words`` words becomes a single shingle.
        """
        words, offsets = split_words(pc.ascii_lower(texts))
        word_hashes = hash_words(words)
        shingles = hash_ngrams(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            if end - start >= self.shingle_words:
                sorted_shingles = np.sort(
                    shingles[start : end - self.shingle_words + 1]
                )
                shingle_sets.append(sorted_shingles[find_run_starts(sorted_shingles)])
            else:
                shingle_sets.append(
                    hash_ngrams(word_hashes[start:end], max(end - start, 1))
                )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each shingle set. Each set must be non-empty.

        The low bits of each minimum hash are replaced by its coordinate index, so a single
        integer identifies the (coordinate, hash) pair.
        """
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        min_hashes = np.empty((self.coordinates, len(shingle_sets)), np.uint64)
        if shingle_sets:
            shingles = np.concatenate(shingle_sets)
            starts = lengths_to_offsets(list(map(len, shingle_sets)))[:-1]
            permuted = np.empty_like(shingles)
            for row, multiplier in zip(
                min_hashes, mix64(coordinates + GOLDEN_RATIO_64) | np.uint64(1)
            ):
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts, out=row
                )
        index_bits = np.uint64(self.coordinates.bit_length())
        return (min_hashes.T >> index_bits << index_bits | coordinates).view(np.int64)


def sign(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each document's ``key``, ``n_shingles``, shingle set ``digest`` and ``signature``."""
    for chunk in chunk_batches(batches, "text", 1 << 18):
        shingle_sets = similarity.shingle_sets(chunk["text"])
        set_sizes = np.array(list(map(len, shingle_sets)), np.int64)
        signatures = similarity.signatures(
            [shingles for shingles in shingle_sets if len(shingles)]
        )
        offsets = lengths_to_offsets(similarity.coordinates * (set_sizes > 0)).astype(
            np.int32
        )
        digests = [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_shingles": set_sizes,
                "digest": pa.array(digests, pa.binary()),
                "signature": pa.ListArray.from_arrays(offsets, signatures.ravel()),
            }
        )


def list_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Explode each text into one (``node``, ``shingle``) row per distinct shingle."""
    for chunk in chunk_batches(batches, "text"):
        shingle_sets = similarity.shingle_sets(chunk["text"])
        nodes = np.repeat(chunk["node"].to_numpy(), list(map(len, shingle_sets)))
        yield pa.record_batch(
            {"node": nodes, "shingle": np.concatenate(shingle_sets).view(np.int64)}
        )


def rank_common_shingles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig, common: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each ``node`` with its count of ``common`` shingles and its remaining ``rare`` ones.

    A token's ``rest`` is the cumulative count of the text's common shingles, from the most
    frequent through the token's own. A ``token`` is returned only if that count is a large enough
    fraction of the shingle set to meet the similarity threshold.
    """
    common = common.sort_by([("n_holders", "descending"), ("token", "ascending")])
    tokens = common["token"].to_numpy()
    common_shingles, ranks = np.unique(
        common["shingle"].to_numpy().view(np.uint64), return_index=True
    )

    def rank_shingles(shingles: np.ndarray) -> tuple:
        positions = np.searchsorted(common_shingles, shingles)
        is_common = positions < np.searchsorted(common_shingles, shingles, "right")
        doc_tokens = tokens[np.sort(ranks[positions[is_common]])]
        cumulative_counts = np.append(find_run_starts(doc_tokens), len(doc_tokens))[1:]
        cumulative_counts = cumulative_counts[
            similarity.is_reached(cumulative_counts, len(shingles))
        ]
        return (
            len(doc_tokens),
            doc_tokens[cumulative_counts - 1],
            cumulative_counts,
            shingles[~is_common].view(np.int64),
        )

    for chunk in chunk_batches(batches, "text"):
        n_common, *list_columns = zip(
            *map(rank_shingles, similarity.shingle_sets(chunk["text"]))
        )
        list_columns = [
            pa.array(values, pa.list_(pa.int64())) for values in list_columns
        ]
        column_names = ["node", "n_common", "token", "rest", "rare"]
        yield pa.record_batch(
            [chunk["node"], pa.array(n_common), *list_columns], column_names
        )


def link_block(block: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return a forest of (``node``, ``root``) edges for the components that the block connects.

    Candidates for each document come from merging the posting lists of its ``prefix``. The long
    posting lists of its other coordinates are skipped; their collisions are counted by comparing
    signatures instead. Candidates already in the same component are also skipped. Those with
    enough collisions are verified by exact Jaccard similarity on the full shingle sets.
    """
    shingle_sets, signatures = [], []
    for chunk in chunk_batches(block.to_batches(), "text", 1 << 18):
        shingle_sets += similarity.shingle_sets(chunk["text"])
        signatures.append(similarity.signatures(shingle_sets[-chunk.num_rows :]))
    signatures = np.concatenate(signatures)
    set_sizes = np.array(list(map(len, shingle_sets)))
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    set_offsets = lengths_to_offsets(set_sizes)
    in_set = np.zeros(len(distinct_shingles), np.int32)
    min_collisions = similarity.min_collisions

    prefixes = block["prefix"].combine_chunks()
    tokens = prefixes.flatten().to_numpy()
    prefix_offsets = lengths_to_offsets(prefixes.value_lengths())
    sort_order = np.argsort(tokens, kind="stable")
    postings = pc.list_parent_indices(prefixes).to_numpy()[sort_order]
    posting_starts = np.searchsorted(tokens[sort_order], tokens)
    posting_positions = np.argsort(sort_order)

    def verify_candidates(doc: int, other_docs: np.ndarray) -> np.ndarray:
        doc_shingles = shingle_ids[set_offsets[doc] : set_offsets[doc + 1]]
        in_set[doc_shingles] = 1
        other_shingles = shingle_ids[
            concat_ranges(set_offsets[other_docs], set_sizes[other_docs])
        ]
        intersection = segment_sums(
            in_set[other_shingles], lengths_to_offsets(set_sizes[other_docs])
        ).astype(np.int64)
        in_set[doc_shingles] = 0
        return other_docs[
            similarity.is_reached(
                intersection, set_sizes[doc] + set_sizes[other_docs] - intersection
            )
        ]

    components = block["component"].to_numpy()
    roots = components.copy()
    for doc in range(block.num_rows):
        prefix_slice = slice(prefix_offsets[doc], prefix_offsets[doc + 1])
        earlier_docs = postings[
            concat_ranges(
                posting_starts[prefix_slice],
                posting_positions[prefix_slice] - posting_starts[prefix_slice],
            )
        ]
        candidates = np.flatnonzero(
            np.bincount(earlier_docs[roots[earlier_docs] != roots[doc]])
        )
        collisions = (signatures[candidates] == signatures[doc]).sum(axis=1)
        ranked_candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]
        # Verify the top candidate first: merging with its component usually prunes most others.
        for other_docs in (ranked_candidates[:1], ranked_candidates[1:]):
            other_docs = other_docs[roots[other_docs] != roots[doc]]
            if len(other_docs):
                merged_roots = np.append(
                    roots[verify_candidates(doc, other_docs)], roots[doc]
                )
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
    root_changed = roots != components
    return pa.table({"node": components[root_changed], "root": roots[root_changed]})
