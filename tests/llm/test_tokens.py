"""Tests for token counts and token shards against the upstream tokenizer libraries."""

import os
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sheetdock.llm import jobs, token_shards
from sheetdock.llm.token_counts import count_tokens
from sheetdock.llm.token_shards import Encoding, TokenShards
from sheetdock.llm.vocabularies import Vocabulary
from sheetdock.llm.wavelet import Shard, WaveletMatrix
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
SPECIAL_CASE_ROWS = [(800, "a <s> b </s> <|endoftext|> c"), (801, "  two  spaces \n")]


@cache
def library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name == PIECES:
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_expected_counts(rows, name):
    return Counter(
        (row[0], len((row[1] or "").encode()), len(library(name)(row[1])))
        for row in rows
    )


def test_appends_only_distinct_cache_misses(spark, tmp_path):
    def run_and_get_cache_stats(rows, name):
        counts_df = count_tokens(
            documents(spark, rows), Vocabulary.read(name), str(tmp_path)
        )
        assert collect_row_counts(
            counts_df, "doc_id", "n_bytes", "n_tokens"
        ) == compute_expected_counts(rows, name)
        return (
            counts_df.where("was_cached").count(),
            spark.read.parquet(str(tmp_path)).count(),
        )

    rows = make_edge_case_rows() + SPECIAL_CASE_ROWS
    n_distinct = len({row[1] or "" for row in rows})
    assert run_and_get_cache_stats(rows, PIECES) == (0, n_distinct)
    assert run_and_get_cache_stats([*rows, (1, "new"), (2, "new")], PIECES) == (
        len(rows),
        n_distinct + 1,
    )
    assert run_and_get_cache_stats(rows, PIECES) == (len(rows), n_distinct + 1)
    assert run_and_get_cache_stats(rows, BYTE_BPE) == (0, 2 * n_distinct + 1)


def test_identical_normalized_texts_share_cache_entry(spark, tmp_path):
    docs_df = documents(spark, [(1, "Some Text"), (2, "some text")])
    counts_df = count_tokens(docs_df, Vocabulary.read(PIECES), str(tmp_path), F.lower)
    assert collect_row_counts(counts_df, "n_tokens") == Counter(
        [(len(library(PIECES)("some text")),)] * 2
    )
    assert spark.read.parquet(str(tmp_path)).count() == 1


def test_token_count_job_matches_reference_on_sample_data(spark):
    expected = Counter(
        (*row, row[2] > 4096)
        for row in compute_expected_counts(read_sample_rows(), PIECES)
    )
    assert (
        collect_row_counts(jobs.cached_token_counts(spark, get_sample_dir()))
        == expected
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 9) | st.integers(0, 70_000), min_size=1, max_size=400))
def test_wavelet_matrix_queries_match_source_sequence(ids):
    ids, positions = np.array(ids, np.uint32), np.arange(len(ids) + 1)
    shard = Shard(
        3, pa.array([None], pa.int64()), np.array([0, len(ids)]), WaveletMatrix.of(ids)
    )
    matrix = Shard.from_bytes(shard.to_bytes() + b"\n").tokens
    assert (
        matrix.decode().tolist()
        == matrix.access(positions[:-1]).tolist()
        == ids.tolist()
    )
    for token_id in {*ids[:8].tolist(), 5, 99_999}:
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert matrix.rank(token_id, positions).tolist() == [
            0,
            *np.cumsum(ids == token_id),
        ]


@pytest.fixture(scope="module")
def by_word():
    return jobs.load_training_encoding().encoder()


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text(" \t\n\x0b\x1c\x85\xa0'sΣİé<|>1.,!*)S\u0301"), min_size=1
    )
)
def test_per_word_encoding_matches_full_text_encoding(by_word, texts):
    assert by_word(pa.array(texts)).to_pylist() == list(map(library(WORD_BPE), texts))


def test_word_cache_resets_when_full(by_word, monkeypatch):
    monkeypatch.setattr(token_shards, "REMEMBERED_WORDS", 5)
    for text in (generate_text(1, 20), generate_text(2, 20)):
        assert by_word(pa.array([text])).to_pylist() == [library(WORD_BPE)(text)]
    assert len(by_word.words) <= 21


def test_per_word_encoding_rejects_incompatible_tokenizer():
    with pytest.raises(ValueError):
        Encoding(Vocabulary.read(BYTE_BPE), 1, by_word=True).check()


@pytest.mark.parametrize("name", [WORD_BPE, PIECES])
def test_shards_round_trip_and_support_token_lookups(spark, tmp_path, name):
    rows = (
        [(i, generate_text(i, i % 50)) for i in range(200, 0, -1)]
        + make_edge_case_rows()
        + SPECIAL_CASE_ROWS
    )
    encoding = Encoding(Vocabulary.read(name), 1, by_word=name == WORD_BPE)
    TokenShards.write(
        documents(spark, rows), encoding, str(tmp_path / "out"), shard_tokens=700
    )
    shards = TokenShards(spark, str(tmp_path / "out"))
    assert (
        shards.manifest().count() == len(list(tmp_path.glob("out/shards/part-*"))) > 8
    )

    actual_rows = shards.documents().orderBy("start").collect()
    expected = Counter((row[0], (*library(name)(row[1]), 1)) for row in rows)
    assert Counter((row.doc_id, tuple(row.ids)) for row in actual_rows) == expected
    assert [row.doc_id for row in actual_rows] == sorted(
        (r[0] for r in rows), key=lambda i: (i is None, i)
    )
    assert [row.start for row in actual_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in actual_rows])[:-1],
    ]

    occurrences = [
        (row.doc_id, i, row.start + i, t)
        for row in actual_rows
        for i, t in enumerate(row.ids)
    ]
    top_tokens = Counter(occurrence[-1] for occurrence in occurrences).most_common(3)
    assert collect_row_counts(
        shards.count([t for t, _ in top_tokens] + [99_999])
    ) == Counter([*top_tokens, (99_999, 0)])
    assert collect_row_counts(shards.occurrences(top_tokens[2][0])) == Counter(
        occurrence[:3]
        for occurrence in occurrences
        if occurrence[3] == top_tokens[2][0]
    )
    samples = occurrences[::997] + occurrences[-1:]
    assert collect_row_counts(
        shards.tokens_at([s[2] for s in samples] + [-1])
    ) == Counter(s[2:] for s in samples)
    assert shards.tokens_at([len(occurrences)]).collect() == []


def test_shard_job_matches_reference_on_sample_data(spark):
    expected, start = Counter(), 0
    for doc_id, text, *_ in sorted(read_sample_rows()):
        ids = np.array([*library(WORD_BPE)(text), 1], "<u4")
        expected[doc_id, start, len(ids), zlib.crc32(ids)] += 1
        start += len(ids)
    assert collect_row_counts(jobs.token_files(spark, get_sample_dir())) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    docs_df = documents(spark, [])
    assert (
        count_tokens(
            docs_df, Vocabulary.read(PIECES), str(tmp_path / "cache")
        ).collect()
        == []
    )
    shards = TokenShards.write(
        docs_df, jobs.load_training_encoding(), str(tmp_path / "out")
    )
    assert shards.documents().collect() == []
