"""Ranked lexical search that scans the documents with an Aho-Corasick automaton.

Documents are not indexed. The terms of a block of query items are compiled into one automaton,
each wrapped in delimiters so that only whole terms match. The automaton is broadcast and the
corpus is scanned twice: once to compute the document count, total term count and document
frequencies, and once to compute term frequencies and score each document against the items that
contain those terms. Document texts are never shuffled, and each task returns only its top-k
documents per item.

A term is a sequence of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Null
and empty texts have no terms: such documents are excluded from the statistics and such items
return no hits. Ties go to the smaller id. Duplicate documents are counted and ranked separately.
Documents with a null id count towards the statistics but are not returned. Rows with the same item
id, including null, are merged into one item with the union of their terms. Texts are never
truncated, extra columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.arrays import (
    lengths_to_offsets,
    texts_to_bytes,
    chunk_batches,
    concat_ranges,
    find_run_starts,
)
from sheetdock.llm.columns import doc_id, text_or_empty
from sheetdock.llm.ranking import TopKHits, broadcast, iter_query_blocks, rank_top_k
from sheetdock.llm.steps import Steps, store_result

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Translation table for UTF-8 text: lowercases A-Z and maps every non-term byte to a space.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
# Limit on the score matrix cells and per-item term contributions a task processes at once.
_MAX_MATRIX_CELLS = 1 << 18


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 90

    def weights(self, n_docs: int, doc_freqs: np.ndarray) -> np.ndarray:
        idf_ratios = (
            (2 * n_docs + 2) / (2 * doc_freq + 1) for doc_freq in doc_freqs.tolist()
        )
        return np.array(
            [math.floor(1000 * math.log(ratio)) for ratio in idf_ratios], np.int64
        )

    def length_percents(
        self, doc_lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        b = self.b_percent
        return np.array(
            [100 - b + b * n * n_docs // n_terms for n in doc_lengths.tolist()],
            np.int64,
        )

    def saturated(
        self, term_freqs: np.ndarray, length_percents: np.ndarray
    ) -> np.ndarray:
        return (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * length_percents)
        )


class _TermCounts(NamedTuple):
    """Document lengths in terms, and sparse (document, term, count) entries sorted by document."""

    lengths: np.ndarray
    docs: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _build_automaton(terms: pa.Array) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for term_id, term in enumerate(terms.to_pylist()):
        automaton.add_word(f" {term} ".encode().decode("latin-1"), term_id)
    automaton.make_automaton()
    return automaton


def _count_terms(texts: pa.Array, automaton: ahocorasick.Automaton) -> _TermCounts:
    """Count terms per text. Texts must start and end with a space so no match spans two texts."""
    data, offsets = texts_to_bytes(texts)
    normalized = data.tobytes().translate(_CASE_FOLD_TABLE)
    is_space = np.frombuffer(normalized, np.uint8) == ord(" ")
    doc_lengths = np.diff(
        np.searchsorted(np.flatnonzero(is_space[:-1] & ~is_space[1:]), offsets)
    )
    matches = np.fromiter(
        chain.from_iterable(automaton.iter(normalized.decode("latin-1"))), np.int64
    )
    match_ends, term_ids = matches.reshape(-1, 2).T
    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(match_ends, offsets))
    )
    packed_keys, counts = np.unique(doc_indices << 32 | term_ids, return_counts=True)
    return _TermCounts(doc_lengths, packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)


def _compute_corpus_stats(
    batches: Iterator[pa.RecordBatch], automaton: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's nonzero counters by index.

    The counters are the document frequency of each term, followed by the number of documents
    with at least one term and the total term count.
    """
    counters = np.zeros(len(automaton.value) + 2, np.int64)
    for chunk in chunk_batches(batches, "text"):
        term_counts = _count_terms(chunk["text"], automaton.value)
        np.add.at(counters, term_counts.terms, 1)
        counters[-2:] += (
            np.count_nonzero(term_counts.lengths),
            term_counts.lengths.sum(),
        )
    nonzero_indices = np.flatnonzero(counters)
    yield pa.record_batch({"counter": nonzero_indices, "n": counters[nonzero_indices]})


def _score_documents(
    batches: Iterator[pa.RecordBatch],
    automaton: Broadcast,
    lookup: Broadcast,
    bm25: Bm25,
    k: int,
) -> Iterator[pa.RecordBatch]:
    query_block, items_by_term, term_offsets, idf_weights, n_docs, n_terms = (
        lookup.value
    )
    n_items = query_block.num_rows
    n_items_per_term = np.diff(term_offsets)
    top_hits = TopKHits(np.ones(n_items, np.int64), k)
    for chunk in chunk_batches(batches, "text"):
        term_counts = _count_terms(chunk["text"], automaton.value)
        doc_ids = chunk["doc_id"].to_numpy()
        length_norms = bm25.length_percents(term_counts.lengths, n_docs, n_terms)
        term_scores = idf_weights[term_counts.terms] * bm25.saturated(
            term_counts.counts, length_norms[term_counts.docs]
        )
        doc_offsets = np.searchsorted(term_counts.docs, np.arange(len(doc_ids) + 1))
        cumulative_cost = lengths_to_offsets(n_items_per_term[term_counts.terms])[
            doc_offsets[:-1]
        ] + n_items * np.arange(len(doc_ids))
        for start, end in pairwise(
            [*find_run_starts(cumulative_cost // _MAX_MATRIX_CELLS), len(doc_ids)]
        ):
            entry_slice = slice(doc_offsets[start], doc_offsets[end])
            repeats = n_items_per_term[term_counts.terms[entry_slice]]
            cell_indices = np.repeat(
                (term_counts.docs[entry_slice] - start) * n_items, repeats
            )
            cell_indices += items_by_term[
                concat_ranges(term_offsets[term_counts.terms[entry_slice]], repeats)
            ]
            scores = np.zeros((end - start, n_items), np.int64)
            np.add.at(
                scores.reshape(-1),
                cell_indices,
                np.repeat(term_scores[entry_slice], repeats),
            )
            doc_indices, item_indices = np.nonzero(scores >= top_hits.floors)
            top_hits.offer(
                item_indices,
                doc_ids[start + doc_indices],
                scores[doc_indices, item_indices],
            )
    yield top_hits.rows(query_block)


def _search_block(
    intermediates: Steps,
    texts_df: DataFrame,
    query_block: pa.RecordBatch,
    schema: str,
    bm25: Bm25,
    k: int,
) -> DataFrame:
    encoded_terms = query_block["terms"].flatten().dictionary_encode()
    term_ids = encoded_terms.indices.to_numpy()
    items_by_term = pc.list_parent_indices(query_block["terms"]).to_numpy()[
        np.argsort(term_ids)
    ]
    with broadcast(
        intermediates.spark, _build_automaton(encoded_terms.dictionary)
    ) as automaton:
        stats_fn = partial(_compute_corpus_stats, automaton=automaton)
        partition_stats_df = texts_df.select("text").mapInArrow(
            stats_fn, "counter bigint, n bigint"
        )
        totals = intermediates.store(
            partition_stats_df.groupBy("counter").agg(F.sum("n").alias("n"))
        ).toArrow()
        counters = np.zeros(len(encoded_terms.dictionary) + 2, np.int64)
        counters[totals["counter"].to_numpy()] = totals["n"].to_numpy()
        n_docs, n_terms = counters[-2:].tolist()
        lookup = (
            query_block.select(["query", "query_id"]),
            items_by_term,
            lengths_to_offsets(np.bincount(term_ids)),
            bm25.weights(n_docs, counters[:-2]),
            n_docs,
            max(n_terms, 1),
        )
        with broadcast(intermediates.spark, lookup) as broadcast_lookup:
            score_fn = partial(
                _score_documents,
                automaton=automaton,
                lookup=broadcast_lookup,
                bm25=bm25,
                k=k,
            )
            hits_df = texts_df.where("doc_id IS NOT NULL").mapInArrow(score_fn, schema)
            return intermediates.store(rank_top_k(hits_df, k))


def search(
    docs_df: DataFrame,
    items_df: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the top ``k`` documents with a positive score for each item.

    ``items_df`` has columns ``item_id`` and ``text``; the result has ``item_id``, ``rank``,
    ``doc_id`` and ``score``. Items are grouped into blocks whose distinct terms total about
    ``block_bytes``. Each block needs one automaton and two scans of the documents.
    """
    lowercase_text = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    terms = F.explode(
        F.regexp_extract_all(lowercase_text, F.lit(TERM_PATTERN), 0)
    ).alias("term")
    queries_df = (
        items_df.select(F.col("item_id").alias("query_id"), terms)
        .groupBy("query_id")
        .agg(F.collect_set("term").alias("terms"))
        .withColumn("n_bytes", F.octet_length(F.array_join("terms", " ")))
    )
    schema = f"query bigint, query_id {dict(queries_df.dtypes)['query_id']}, id bigint, score bigint"
    padded_text = F.concat(F.lit(" "), text_or_empty(), F.lit(" "))
    texts_df = docs_df.select(doc_id().alias("doc_id"), padded_text.alias("text"))
    with Steps(docs_df.sparkSession) as intermediates:
        block_results = [
            _search_block(intermediates, texts_df, query_block, schema, bm25, k)
            for query_block in iter_query_blocks(intermediates, queries_df, block_bytes)
        ] or [intermediates.spark.createDataFrame([], f"{schema}, rank int")]
        hits_df = reduce(DataFrame.union, block_results)
        return store_result(
            hits_df.selectExpr("query_id AS item_id", "rank", "id AS doc_id", "score")
        )
