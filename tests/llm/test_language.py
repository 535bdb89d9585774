"""Test language identification accuracy on held-out documents."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pyarrow as pa
import pytest

from sheetdock.llm import jobs
from sheetdock.llm.language import (
    TYPICAL_LOGIT,
    build_codewords,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)


def generate_language_text(language, seed, n_words):
    """Generate text in a synthetic language with its own syllables drawn from a shared alphabet."""
    language_rng = random.Random(language)
    rng = random.Random(seed)
    syllables = [
        language_rng.choice("bdgklmnprst") + language_rng.choice("aeiouäя")
        for _ in range(14)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(f"l{i % 9}", i, 60), f"l{i % 9}") for i in range(360)
    ]
    return train_language_model(
        documents(spark, [*rows, (None, None, "l1"), (1, "text", None)]),
        sample_per_language=20,
    )


def test_held_out_accuracy_on_sample_data(spark):
    labels = {row[0]: row[2] for row in read_sample_rows()}
    rows = jobs.language_id(spark, get_sample_dir()).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_classifies_nine_languages_despite_flipped_bit(spark, model):
    docs_df = documents(
        spark,
        [
            (i, generate_language_text(f"l{i % 9}", -i, 25).upper())
            for i in range(1, 181)
        ],
    )
    expected = Counter((i, f"l{i % 9}") for i in range(1, 181))
    assert (
        collect_row_counts(identify_languages(docs_df, model), "doc_id", "lang_pred")
        == expected
    )
    weights = model.weights.copy()
    weights[:, 2] *= -1
    assert (
        collect_row_counts(
            identify_languages(docs_df, replace(model, weights=weights)),
            "doc_id",
            "lang_pred",
        )
        == expected
    )


def test_uses_full_text_and_flags_mixed_languages_as_ambiguous(spark, model):
    mostly_l2 = f"{generate_language_text('l1', 1, 2000)} {generate_language_text('l2', 2, 30_000)}"
    mixed = (
        f"{generate_language_text('l1', 1, 300)} {generate_language_text('l2', 2, 300)}"
    )
    mostly_l2, mixed = (
        identify_languages(documents(spark, [(1, mostly_l2), (2, mixed)]), model)
        .orderBy("doc_id")
        .collect()
    )
    assert (mostly_l2.lang_pred, mostly_l2.ambiguous) == ("l2", False)
    assert mixed.ambiguous and mixed.score < mostly_l2.score


def test_predictions_match_reference_loss_weighted_decoder(spark):
    rows = [
        (i, generate_language_text(f"l{i % 4}", i, 1 + i % 3), f"l{i % 4}")
        for i in range(200)
    ]
    docs_df = documents(spark, rows)
    fitted_model = train_language_model(docs_df)
    logits = fitted_model.logits(pa.array(text for _, text, _ in rows)).tolist()
    codewords = dict(zip(fitted_model.languages, fitted_model.code.tolist()))
    weights = {}
    for language, codeword in codewords.items():
        class_logits = [
            doc_logits for doc_logits, row in zip(logits, rows) if row[2] == language
        ]
        correct_counts = [
            1 + sum(doc_logits[i] * sign > 0 for doc_logits in class_logits)
            for i, sign in enumerate(codeword)
        ]
        weights[language] = [n / sum(correct_counts) for n in correct_counts]
    assert any(len(set(bit_weights)) > 1 for bit_weights in weights.values())

    def compute_loss(doc_logits, language):
        terms = zip(weights[language], codewords[language], doc_logits)
        return sum(
            weight * math.log1p(math.exp(-sign * logit))
            for weight, sign, logit in terms
        )

    for row, doc_logits in zip(
        identify_languages(docs_df, fitted_model).orderBy("doc_id").collect(),
        logits,
        strict=True,
    ):
        (best_loss, language), (second_loss, _), *_ = sorted(
            (compute_loss(doc_logits, name), name) for name in codewords
        )
        assert (row.lang_pred, row.score) == (
            language,
            pytest.approx(math.exp(-best_loss), rel=1e-4),
        )
        assert row.ambiguous == (second_loss - best_loss < TYPICAL_LOGIT / 4)


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = 15 😀")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    has_letter = Counter(
        (row[0], any(c.isalpha() for c in row[1] or "")) for row in rows
    )
    assert (
        Counter((row.doc_id, row.lang_pred != "und") for row in predictions)
        == has_letter
    )
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert identify_languages(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labelled, answer", [([], "und"), ([(1, "bonjour", "fr")], "fr")]
)
def test_handles_fewer_than_two_training_languages(spark, labelled, answer):
    predictions_df = identify_languages(
        documents(spark, [(1, "hello")]),
        train_language_model(documents(spark, labelled)),
    )
    assert collect_row_counts(predictions_df, "lang_pred") == Counter([(answer,)])


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 9, 40])
def test_hamming_distance_is_at_least_half_codeword_length(n_languages):
    codewords = build_codewords(n_languages)
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()
    assert all(2 * (a != b).sum() >= len(a) for a, b in combinations(codewords, 2))
