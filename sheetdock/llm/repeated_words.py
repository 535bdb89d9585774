"""Removes long word sequences that repeat in the corpus, using a compacted De Bruijn graph.

Each window of k words is an edge from the node of its first k - 1 words to the node of its last
k - 1 words. A node is a junction unless all its occurrences share the same incoming and outgoing
edge. Joining the junctions back to the text splits it into nonbranching paths, whose edges all
occur equally often. One comparison per path therefore covers thousands of windows: the path's
source words are hashed, and the path is a duplicate if another has the same digest. A hash
collision in the graph can only add a split point.

Every occurrence is removed, including the first, and repeats within a single text count. Null text
has no words. Duplicate rows count as copies of each other. Ids only label the output, so they may
be null or non-unique. Texts are never truncated, other columns are ignored, and empty input
produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_ngrams,
    chunk_batches,
    concat_ranges,
)
from sheetdock.llm.columns import index_range
from sheetdock.llm.passages import (
    WindowConfig,
    find_candidate_passages,
    remove_passages,
)
from sheetdock.llm.steps import Steps
from sheetdock.operators.joins import join_summary


def _emit_node_occurrences(
    batches: Iterator[pa.RecordBatch], windows: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each node occurrence, with its incoming and outgoing edges hashed into ``through``."""
    for chunk in chunk_batches(batches, "text", 1 << 18):
        tokens, bounds = windows.tokens(chunk["text"])
        n_nodes = np.diff(bounds) - windows.length + 2
        positions = concat_ranges(bounds[:-1], n_nodes)
        offsets = concat_ranges(np.zeros_like(n_nodes), n_nodes)
        edges = np.pad(hash_ngrams(tokens, windows.length), 1)
        incoming = edges[positions] * (offsets > 0)
        outgoing = edges[positions + 1] * (offsets < np.repeat(n_nodes - 1, n_nodes))
        yield pa.record_batch(
            {
                "node": hash_ngrams(tokens, windows.length - 1)[positions].view(
                    np.int64
                ),
                "through": (incoming * GOLDEN_RATIO_64 + outgoing).view(np.int64),
                "passage": np.repeat(chunk["passage"].to_numpy(), n_nodes),
                "at": offsets.astype(np.int32),
            }
        )


def _find_nonbranching_paths(
    tables: Steps, passages: DataFrame, windows: WindowConfig
) -> DataFrame:
    """Return each path occurrence: ``passage``, ``start`` and ``end`` word offsets, ``digest``."""
    texts = passages.select("passage", F.col("content").cast("string").alias("text"))
    node_occurrences = texts.mapInArrow(
        partial(_emit_node_occurrences, windows=windows),
        "node bigint, through bigint, passage bigint, at int",
    )
    junctions = node_occurrences.groupBy("node").agg(
        (F.min("through") != F.max("through")).alias("branches")
    )
    junctions = tables.store(junctions.where("branches").select("node"))
    split_points = node_occurrences.drop("through").join(junctions, "node", "left_semi")
    split_points = tables.store(
        split_points.groupBy("passage").agg(F.collect_list("at").alias("cuts"))
    )

    node_length = windows.length - 1
    endpoints = F.array(F.lit(0), F.size("words") - node_length)
    boundaries = F.sort_array(F.array_union(F.coalesce("cuts", endpoints), endpoints))
    start = F.col("stops")[F.col("i")]
    end = F.col("stops")[F.col("i") + 1] + node_length
    source_words = F.concat_ws(" ", F.slice("words", start + 1, end - start))
    return (
        texts.join(split_points, "passage", "left")
        .select("passage", "cuts", F.split("text", " ").alias("words"))
        .withColumn("stops", boundaries)
        .withColumn("i", F.explode(index_range(F.size("stops") - 1)))
        .select(
            "passage",
            start.alias("start"),
            end.alias("end"),
            F.unhex(F.sha2(source_words, 256)).alias("digest"),
        )
    )


def remove_repeated_words(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of at least ``window`` words that occurs more than once in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and the remaining
    ``text``, with words separated by single spaces.
    """
    if window < 2:
        raise ValueError("A window needs two words or more.")
    windows = WindowConfig(window, max(1, window // 3, window - 200), of_words=True)
    with Steps(docs.sparkSession) as tables:
        passages, occurrences = find_candidate_passages(tables, docs, windows)
        paths = tables.store(_find_nonbranching_paths(tables, passages, windows))
        duplicate_digests = (
            paths.groupBy("digest").count().where("count > 1").select("digest")
        )
        duplicate_spans = join_summary(
            paths, duplicate_digests, ["digest"], "left_semi"
        )
        partial_duplicates = occurrences.where("copies = 1").join(
            duplicate_spans, "passage"
        )
        deduplicated = remove_passages(
            docs, occurrences.where("copies > 1"), partial_duplicates, windows
        )
    text = F.col("kept").cast("string").alias("text")
    return deduplicated.select(
        "doc_id", F.col("n_tokens").alias("n_words"), "n_removed", "removed", text
    )
