"""Approximate nearest neighbour search by inner product, using one-bit codes with error bounds.

The index is a table of vectors and their codes (see :mod:`sheetdock.llm.bit_codes`), sorted by
cell; a large cell spans many files. A search broadcasts the queries in blocks of bounded size and
never shuffles the index. Tasks estimate inner products from the codes and compute the exact score
only where the estimate's upper bound reaches the query's current k-th best. Each query first probes
its few most promising cells. The k-th best score found there becomes its threshold for all other
cells, which therefore return only improvements and are pruned when their radius rules one out.

A row is skipped if its id is null, or if its vector is null, empty, all zeros, or contains a null
or non-finite value. Shorter vectors are zero-padded. Ties are broken by the smaller id. Duplicate
rows count as separate queries and candidates. Other columns are ignored, and empty input produces
an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.llm.arrays import find_run_starts
from sheetdock.llm.bit_codes import CODE_SCHEMA, Quantizer, normalize_vectors, to_matrix
from sheetdock.llm.ranking import TopKHits, broadcast, iter_query_blocks, rank_top_k
from sheetdock.llm.steps import Steps, bucket_count, store_result, write_table

_HITS_SCHEMA = "query bigint, query_id bigint, id bigint, score double"
_FILE_BYTES = 64 << 20
_SAMPLES_PER_CELL = 16
# Batch size within a task: queries and codes per estimation step, and pairs per exact scoring step.
_TILE_ROWS = 1024
# Allows for float32 rounding error in the estimates.
_SCORE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class SearchConfig:
    """Settings for a top-``k`` search.

    ``confidence`` is the width of the error bounds in standard deviations, and ``probes`` is the
    number of cells scanned first to set each query's score threshold.

    A neighbour tied with the k-th is missed about as often as a standard normal variable exceeds
    ``confidence``, and nearer ones less often. With ``math.inf`` the search is exact.
    """

    k: int = 10
    confidence: float = 2.0
    probes: int = 8
    skip_own_id: bool = True


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = df.where(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding")
    )


def _encode(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TILE_ROWS):
            rows = batch.slice(start, _TILE_ROWS)
            codes = quantizer.encode(to_matrix(rows["embedding"], quantizer.width))
            yield pa.record_batch(
                {name: rows[name] for name in rows.schema.names} | codes
            )


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split index batches into single-cell tiles of at most ``_TILE_ROWS`` rows."""
    for batch in batches:
        for cell_start, cell_end in pairwise(
            [*find_run_starts(batch["cell"].to_numpy()), batch.num_rows]
        ):
            for start in range(cell_start, cell_end, _TILE_ROWS):
                yield batch.slice(start, min(_TILE_ROWS, cell_end - start))


def _top_k_eligible_mask(vectors: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return a mask that keeps the first k + 1 distinct ids in each run of identical vectors.

    Identical vectors are adjacent and sorted by ascending id, so later ids cannot win a tie.
    """
    is_run_start = np.append(
        True, (vectors[1:] != vectors[:-1]).any(axis=1) | (ids[1:] < ids[:-1])
    )
    id_ranks = np.cumsum(np.append(True, ids[1:] != ids[:-1]))
    return id_ranks - np.maximum.accumulate(np.where(is_run_start, id_ranks, 0)) <= k


class _PartitionScanner:
    """Scans one partition of the index for one block of queries."""

    def __init__(
        self,
        quantizer: Quantizer,
        search: SearchConfig,
        block: pa.RecordBatch,
        thresholds: np.ndarray,
    ):
        self.quantizer, self.search = quantizer, search
        self.query_ids = block["query_id"].to_numpy()
        self.queries = to_matrix(block["embedding"], quantizer.width)
        self.units, norms = normalize_vectors(self.queries)
        self.lengths = np.where(norms > 0, norms, 1)
        self.leaders = TopKHits(thresholds, search.k)

    def meet(self, query_indices: np.ndarray, tile: pa.RecordBatch) -> None:
        vectors = to_matrix(tile["embedding"], self.quantizer.width)
        ids = tile["vec_id"].to_numpy()
        is_eligible = _top_k_eligible_mask(vectors, ids, self.search.k)
        vectors = vectors[is_eligible]
        ids = ids[is_eligible]
        for candidate_queries, candidate_rows in self.candidates(
            query_indices, tile.filter(is_eligible)
        ):
            for start in range(0, len(candidate_rows), _TILE_ROWS):
                query_chunk = candidate_queries[start : start + _TILE_ROWS]
                row_chunk = candidate_rows[start : start + _TILE_ROWS]
                # Sum left to right so identical vectors get identical scores in every task.
                scores = np.cumsum(
                    self.queries[query_chunk] * vectors[row_chunk], axis=1
                )[:, -1]
                self.leaders.offer(query_chunk, ids[row_chunk], scores)

    def candidates(
        self, query_indices: np.ndarray, tile: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (query, row) index pairs whose upper bound reaches the query's threshold.

        Bounds apply to the inner product of query and residual, normalized by the query's norm and
        the tile's radius.
        """
        cell = tile["cell"][0].as_py()
        ids = tile["vec_id"].to_numpy()
        k = self.search.k
        centroid = self.quantizer.centres[cell]
        radius = tile["radius"].to_numpy().max()
        radius = max(radius, _SCORE_TOLERANCE * np.linalg.norm(centroid))
        code_factors = (self.quantizer.code_factors(tile) / radius).astype(np.float32)
        for chunk in np.split(
            query_indices, range(_TILE_ROWS, len(query_indices), _TILE_ROWS)
        ):
            thresholds = self.leaders.floors[chunk] / self.lengths[chunk]
            cutoffs = (
                thresholds - self.units[chunk] @ centroid
            ) / radius - _SCORE_TOLERANCE
            chunk = chunk[cutoffs <= 1]
            cutoffs = cutoffs[cutoffs <= 1].astype(np.float32)
            query_factors = self.quantizer.query_factors(
                self.units[chunk], cell, self.search.confidence
            )
            upper_bounds = query_factors @ code_factors.T
            if len(ids) > k and (lacks_threshold := np.isneginf(cutoffs)).any():
                # Queries that have no threshold yet use the k-th best lower bound instead.
                lower_bounds = upper_bounds[lacks_threshold] - 2 * np.outer(
                    query_factors[lacks_threshold, -1], code_factors[:, -1]
                )
                lower_bounds[self._is_own(chunk[lacks_threshold, None], ids)] = -np.inf
                cutoffs[lacks_threshold] = (
                    np.partition(lower_bounds, -k, axis=1)[:, -k] - _SCORE_TOLERANCE
                )
            chunk_offsets, row_indices = np.divmod(
                np.flatnonzero(upper_bounds >= cutoffs[:, None]), len(ids)
            )
            is_not_self = ~self._is_own(chunk[chunk_offsets], ids[row_indices])
            yield chunk[chunk_offsets[is_not_self]], row_indices[is_not_self]

    def _is_own(self, query_indices: np.ndarray, ids: np.ndarray) -> np.ndarray:
        return (self.query_ids[query_indices] == ids) & self.search.skip_own_id


def _scan_partition(
    quantizer: Quantizer,
    search: SearchConfig,
    shared: Broadcast,
    probing: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Scan each query's probed cells if ``probing`` is set, otherwise all its remaining cells."""
    block, probed_cells, thresholds = shared.value
    scanner = _PartitionScanner(quantizer, search, block, thresholds)
    for tile in _iter_tiles(batches):
        query_indices = np.flatnonzero(
            (probed_cells == tile["cell"][0].as_py()).any(axis=1) == probing
        )
        if len(query_indices):
            scanner.meet(query_indices, tile)
    yield scanner.leaders.rows(block)


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored in a directory as the tables ``codes`` and ``quantizer``."""

    spark: SparkSession
    path: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str,
        sample_size: int = 8192,
        min_bits: int = 256,
        seed: int = 0,
    ) -> VectorIndex:
        """Build an index of ``vec_id`` and ``embedding`` in the new directory ``path``.

        Centroids are fitted on at most ``sample_size`` rows, with at most one centroid per 16
        sampled rows. Each code has one bit per dimension, with a minimum of ``min_bits``.
        """
        spark = vectors.sparkSession
        valid_df = _filter_valid_vectors(vectors)
        n_rows, width = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        sample_key = F.pmod(
            F.xxhash64(F.lit(seed), "vec_id", "embedding"), F.lit(max(n_rows, 1))
        )
        sample_table = (
            valid_df.where(sample_key < sample_size)
            .orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()
        )
        sample = to_matrix(sample_table["embedding"].combine_chunks(), width or 1)
        sample = sample if len(sample) else np.zeros((1, width or 1))
        n_cells = max(1, min(math.isqrt(n_rows) // 4, len(sample) // _SAMPLES_PER_CELL))
        quantizer = Quantizer.fit(sample, n_cells, min_bits, seed)

        encode = partial(_encode, quantizer=quantizer)
        codes = valid_df.mapInArrow(encode, f"{valid_df.schema.toDDL()}, {CODE_SCHEMA}")
        sort_keys = ["cell", F.xxhash64("embedding"), "vec_id"]
        n_files = bucket_count(spark, 5 * n_rows * quantizer.width, _FILE_BYTES)
        codes = codes.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
            *sort_keys
        )
        write_table(codes, f"{path}/codes")
        model = pa.table(
            {name: [matrix.tolist()] for name, matrix in vars(quantizer).items()}
        )
        write_table(spark.createDataFrame(model), f"{path}/quantizer")
        return cls(spark, path)

    @cached_property
    def quantizer(self) -> Quantizer:
        model = self.spark.read.parquet(f"{self.path}/quantizer").first()
        return Quantizer(np.array(model.centres), np.array(model.rotation))

    @cached_property
    def codes(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/codes")

    def search(
        self,
        queries: DataFrame,
        search: SearchConfig = SearchConfig(),
        block_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and the exact inner product as ``score``.

        ``queries`` has ``vec_id`` and ``embedding``. Queries are broadcast in blocks of about
        ``block_bytes``, and the index is scanned twice per block.
        """
        n_bytes = 8 * F.greatest(F.size("embedding"), F.lit(self.quantizer.width)) + 64
        sized_queries = (
            _filter_valid_vectors(queries)
            .toDF("query_id", "embedding")
            .withColumn("n_bytes", n_bytes)
        )
        with Steps(self.spark) as steps:
            block_hits = [
                self._search_block(steps, block, search)
                for block in iter_query_blocks(steps, sized_queries, block_bytes)
            ] or [self.spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int")]
            hits = reduce(DataFrame.union, block_hits)
            return store_result(
                hits.selectExpr("query_id", "rank", "id AS vec_id", "score")
            )

    def _search_block(
        self, steps: Steps, block: pa.RecordBatch, search: SearchConfig
    ) -> DataFrame:
        queries = to_matrix(block["embedding"], self.quantizer.width)
        probed_cells = np.concatenate(
            [
                np.argsort(-chunk @ self.quantizer.centres.T)[
                    :, : search.probes
                ].astype(np.int32)
                for chunk in np.split(
                    queries, range(_TILE_ROWS, len(queries), _TILE_ROWS)
                )
            ]
        )

        def find_top_k(
            thresholds: np.ndarray, previous_hits: DataFrame | None
        ) -> DataFrame:
            with broadcast(self.spark, (block, probed_cells, thresholds)) as shared:
                scan = partial(
                    _scan_partition,
                    self.quantizer,
                    search,
                    shared,
                    previous_hits is None,
                )
                hits = self.codes.mapInArrow(scan, _HITS_SCHEMA)
                hits = (
                    hits
                    if previous_hits is None
                    else hits.union(previous_hits.drop("rank"))
                )
                return steps.store(rank_top_k(hits, search.k))

        thresholds = np.full(block.num_rows, -np.inf)
        probe_hits = find_top_k(thresholds, None)
        kth_hits = (
            probe_hits.where(F.col("rank") == search.k)
            .select("query", "score")
            .toArrow()
        )
        thresholds[np.searchsorted(block["query"], kth_hits["query"])] = kth_hits[
            "score"
        ]
        return find_top_k(thresholds, probe_hits)


def compute_recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` (``query_id``, ``vec_id``) pairs in ``retrieved``."""
    join_keys = ["query_id", "vec_id"]
    hits = retrieved.select(*join_keys, F.lit(1).alias("hit")).distinct()
    [recall] = (
        ground_truth.select(*join_keys)
        .join(hits, join_keys, "left")
        .agg(F.expr("avg(nvl(hit, 0))"))
        .first()
    )
    return 1.0 if recall is None else recall
