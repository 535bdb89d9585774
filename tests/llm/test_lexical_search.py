"""Test BM25 search against a reference that scores every document for every query."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sheetdock.llm import jobs, jobs_sql
from sheetdock.llm.lexical_search import Bm25, search
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    query_sample_data,
    get_sample_dir,
)


def tokenize_terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def rank_documents_bm25(rows, items, k, k1_tenths=8, b_percent=90):
    term_freqs = [
        (row[0], Counter(tokenize_terms(row[1])))
        for row in rows
        if tokenize_terms(row[1])
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize_terms(text))

    def compute_score(terms, tf):
        length_norm = 100 - b_percent + b_percent * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1_tenths * length_norm))
            for term in terms & tf.keys()
        )

    for item_id, terms in query_terms.items():
        scores = sorted(
            (-compute_score(terms, tf), doc_id)
            for doc_id, tf in term_freqs
            if doc_id is not None
        )
        for rank, (neg_score, doc_id) in enumerate(scores[:k], 1):
            if neg_score:
                yield item_id, rank, doc_id, -neg_score


def create_items_df(spark, items):
    df = spark.createDataFrame(items, "item_id bigint, text string")
    return df.withColumns(
        {name: F.lit(1) for name in ("query", "terms", "score", "doc_id")}
    )


@pytest.mark.parametrize(
    ("block_bytes", "bm25"), [(1 << 20, Bm25()), (2500, Bm25(12, 75))]
)
def test_hits_match_brute_force_reference(spark, block_bytes, bm25):
    rows = [
        (i, generate_text(i, 1 + i % 60, vocabulary=300)) for i in range(300)
    ] + make_edge_case_rows()
    rows += [(i, "The SAME text, the same.") for i in range(450, 300, -1)]
    items = [(i, generate_text(1000 + i, 1 + i, vocabulary=400)) for i in range(25)]
    items += [
        (30, None),
        (31, "?!"),
        (32, "same"),
        (32, "TEXT"),
        (None, "x 😀 ÉÉN wörd İß"),
    ]
    items += [
        (33, "x" * 5000),
        (34, "unheard"),
        items[3],
        (35, make_edge_case_rows()[4][1]),
    ]
    hits_df = search(
        documents(spark, rows), create_items_df(spark, items), 5, bm25, block_bytes
    )
    assert collect_row_counts(hits_df) == Counter(
        rank_documents_bm25(rows, items, 5, bm25.k1_tenths, bm25.b_percent)
    )


def test_only_whole_terms_match(spark):
    texts = ["cat", "concatenate cats", "bobcat", "CAT-cat_cat", "caté écat", "c", "at"]
    hits_df = search(
        documents(spark, list(enumerate(texts))), create_items_df(spark, [(1, "Cat")])
    )
    assert collect_row_counts(hits_df, "rank", "doc_id") == Counter([(1, 3), (2, 0)])


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], [(1, "a")]), ([(1, "a")], []), ([(1, None), (2, "...")], [(1, "a")])],
)
def test_returns_no_hits_for_inputs_without_terms(spark, rows, items):
    hits_df = search(documents(spark, rows), create_items_df(spark, items))
    assert (
        hits_df.columns == ["item_id", "rank", "doc_id", "score"] and hits_df.isEmpty()
    )


def test_job_matches_reference_sql(spark):
    hits_df = jobs.ranked_search(spark, get_sample_dir())
    assert [data_type for _, data_type in hits_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_row_counts(hits_df) == query_sample_data(
        jobs_sql.BEST_MATCHING_DOCUMENTS_SQL
    )
