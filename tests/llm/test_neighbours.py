"""Tests for nearest-neighbour search against brute-force inner products."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sheetdock.llm import jobs
from sheetdock.llm.bit_codes import Quantizer, normalize_vectors
from sheetdock.llm.neighbours import (
    SearchConfig,
    VectorIndex,
    _PartitionScanner,
    _iter_tiles,
    compute_recall,
)
from tests.llm.corpus import collect_row_counts, get_sample_dir, read_sample_rows

HITS_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return df.withColumns(
        {name: F.lit(1) for name in ("cell", "query", "score", "id", "a.b")}
    )


def matrix_to_rows(matrix, first_id=0):
    return list(enumerate(matrix.astype(np.float32).tolist(), first_id))


def find_exact_neighbours(rows, queries, k, skip_own_id=True):
    def filter_valid_vectors(vector_rows):
        return [
            (vec_id, vector)
            for vec_id, vector, *_ in vector_rows
            if vec_id is not None and vector and None not in vector
            if any(vector) and all(map(math.isfinite, vector))
        ]

    rows = filter_valid_vectors(rows)
    dim = max(len(vector) for _, vector in rows + filter_valid_vectors(queries))
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([np.pad(vector, (0, dim - len(vector))) for _, vector in rows])
    for query_id, query in filter_valid_vectors(queries):
        scores = sum(matrix[:, i] * x for i, x in enumerate(query))
        order = [
            i
            for i in np.lexsort((ids, -scores))
            if ids[i] != query_id or not skip_own_id
        ]
        for rank, i in enumerate(order[:k], 1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def make_mixed_vector_rows():
    """Build random vectors with varying norms, a tight cluster, duplicates and edge cases."""
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(900, 24)) * rng.uniform(0.2, 2, (900, 1))
    clustered = 3 * rng.normal(size=24) + 1e-3 * rng.normal(size=(600, 24))
    rows = matrix_to_rows(
        np.vstack([scattered, clustered, np.tile(3 * rng.normal(size=24), (700, 1))])
    )
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [2.0],
        [1e-30, 0.0],
    ]
    edge_cases = [
        v if v is None or None in v else np.float32(v).tolist() for v in edge_cases
    ]
    return [
        *rows,
        *zip(range(5000, 5400, 50), edge_cases),
        (None, rows[1][1]),
        rows[0],
        (0, rows[2][1]),
    ]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "vectors")
    VectorIndex.build(
        create_vectors_df(spark, make_mixed_vector_rows()), path, sample_size=500
    )
    return VectorIndex(spark, path)


def make_query_rows():
    return [row for row in make_mixed_vector_rows() if (row[0] or 0) % 25 == 0]


@pytest.mark.parametrize(
    ("block_bytes", "skip_own_id"), [(1 << 20, True), (10_000, False)]
)
def test_search_is_exact_with_infinite_confidence(
    spark, index, block_bytes, skip_own_id
):
    queries = [*make_query_rows(), (-7, [0.5] * 40), (-8, [0.0] * 30 + [1.0])]
    config = SearchConfig(k=7, confidence=math.inf, probes=2, skip_own_id=skip_own_id)
    hits_df = index.search(create_vectors_df(spark, queries), config, block_bytes)
    assert collect_row_counts(hits_df) == Counter(
        find_exact_neighbours(make_mixed_vector_rows(), queries, 7, skip_own_id)
    )


def test_search_has_high_recall_with_default_confidence(spark, index):
    hits_df = index.search(
        create_vectors_df(spark, make_query_rows()), SearchConfig(k=20, probes=1)
    )
    exact_df = spark.createDataFrame(
        find_exact_neighbours(make_mixed_vector_rows(), make_query_rows(), 20),
        HITS_SCHEMA,
    )
    assert collect_row_counts(hits_df, "query_id", "rank") == collect_row_counts(
        exact_df, "query_id", "rank"
    )
    assert compute_recall(hits_df, exact_df) >= 0.98
    assert compute_recall(exact_df.where("rank <= 5"), exact_df) == pytest.approx(
        0.25, abs=0.01
    )


def test_indexes_all_valid_rows_and_splits_large_cells_across_files(index):
    rows_per_file = [
        count
        for _, count in collect_row_counts(
            index.codes.groupBy(F.input_file_name()).count()
        )
    ]
    assert sum(rows_per_file) == 2204 and max(rows_per_file) < 700


def test_estimates_are_unbiased_and_bounds_prune_most_candidates():
    rng = np.random.default_rng(2)
    vectors, _ = normalize_vectors(rng.normal(size=(4000, 64)))
    queries = vectors[:50]
    quantizer = Quantizer.fit(vectors[:500], 1, 256, seed=0)
    columns = {"vec_id": np.arange(4000), "embedding": vectors.tolist()}
    codes = pa.record_batch(columns | quantizer.encode(vectors))
    assert len(codes["bits"][0].as_py()) == 256 // 8

    exact_scores = queries @ (vectors - quantizer.centres[0]).T
    factors = quantizer.code_factors(codes).T
    assert (
        abs((quantizer.query_factors(queries, 0, 0) @ factors - exact_scores).mean())
        < 1e-3
    )
    assert (
        0.96
        < (quantizer.query_factors(queries, 0, 2) @ factors >= exact_scores).mean()
        < 0.99
    )

    query_batch = pa.record_batch(
        {"query_id": np.arange(50), "embedding": queries.tolist()}
    )
    scanner = _PartitionScanner(
        quantizer, SearchConfig(), query_batch, np.sort(queries @ vectors.T)[:, -11]
    )
    candidates = (
        rows
        for tile in _iter_tiles([codes])
        for _, rows in scanner.candidates(np.arange(50), tile)
    )
    assert sum(map(len, candidates)) < 0.05 * exact_scores.size


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_search_handles_fewer_than_k_rows(spark, tmp_path, n_rows):
    rows = matrix_to_rows(-np.eye(3)[:n_rows] + 0.25)
    vectors_df = create_vectors_df(spark, rows)
    hits_df = VectorIndex.build(vectors_df, str(tmp_path / "index")).search(vectors_df)
    assert collect_row_counts(hits_df) == Counter(
        find_exact_neighbours(rows, rows, 10) if rows else []
    )


def test_nearest_vectors_job_has_high_recall_on_sample_data(spark):
    rows = read_sample_rows("embeddings")
    exact_hits = list(
        find_exact_neighbours(
            rows, [row for row in rows if row[0] % 20 == 0], len(rows)
        )
    )
    hits_df = jobs.nearest_vectors(spark, get_sample_dir())
    top_k_df = spark.createDataFrame(
        [hit for hit in exact_hits if hit[1] <= 20], HITS_SCHEMA
    )
    assert hits_df.dtypes == top_k_df.dtypes and hits_df.count() == top_k_df.count()
    assert compute_recall(hits_df, top_k_df) >= 0.98
    assert set(collect_row_counts(hits_df.drop("rank"))) <= {
        (query_id, *hit) for query_id, _, *hit in exact_hits
    }
