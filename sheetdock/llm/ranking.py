"""Shared search utilities: size-bounded query blocks and top-k selection per query."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetdock.llm.arrays import find_run_starts
from sheetdock.llm.steps import Steps, sum_column


def iter_query_blocks(
    tables: Steps, queries: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Assign each row a ``query`` number and collect the rows to the driver one block at a time.

    A block's total ``n_bytes`` exceeds ``block_bytes`` by at most the size of one row.
    """
    numbered = tables.store_numbered(queries, "query")
    total_bytes = sum_column(numbered, "n_bytes")
    blocks = [numbered]
    if total_bytes > block_bytes:
        cumulative = tables.store(tables.running_total(numbered, "n_bytes", ["query"]))
        starts = range(0, total_bytes, block_bytes)
        blocks = [
            cumulative.where(F.col("total").between(n + 1, n + block_bytes))
            for n in starts
        ]
    for block in blocks:
        rows = block.toArrow().sort_by("query").combine_chunks()
        yield from (batch for batch in rows.to_batches() if batch.num_rows)


@contextmanager
def broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value and destroy it on exit. Materialize results inside the ``with`` block."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


class TopKHits:
    """Track the top ``k`` hits that one task has seen for each query in a block.

    Higher scores rank first, with ties broken by smaller id. ``floors`` holds each query's minimum
    score for entering the top ``k``; these thresholds rise as hits are added.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors, self.k = min_scores.copy(), k
        self._hits = [(np.empty(0, np.int64), np.empty(0, np.int64), min_scores[:0])]
        self._unsorted = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add candidate hits for the queries at the given indices in the block."""
        eligible = scores >= self.floors[query_indices]
        self._hits.append((query_indices[eligible], ids[eligible], scores[eligible]))
        self._unsorted += np.count_nonzero(eligible) + 1
        if self._unsorted >= self.k * len(self.floors):
            self._keep_best()

    def _keep_best(self) -> None:
        query_indices, ids, scores = map(np.concatenate, zip(*self._hits))
        order = np.lexsort((ids, -scores, query_indices))
        starts = find_run_starts(query_indices[order])
        ranks = np.arange(len(order)) - np.repeat(
            starts, np.diff(starts, append=len(order))
        )
        kth = order[ranks == self.k - 1]
        top_k = order[ranks < self.k]
        self.floors[query_indices[kth]] = scores[kth]
        self._hits, self._unsorted = [
            (query_indices[top_k], ids[top_k], scores[top_k])
        ], 0

    def rows(self, block: pa.RecordBatch) -> pa.RecordBatch:
        """Return the top hits with columns ``query``, ``query_id``, ``id`` and ``score``."""
        self._keep_best()
        [(query_indices, ids, scores)] = self._hits
        query_keys = block.select(["query", "query_id"]).take(query_indices)
        return query_keys.append_column("id", pa.array(ids)).append_column(
            "score", pa.array(scores)
        )


def rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task hits into the global top ``k`` for each query, with a 1-based ``rank``."""
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
