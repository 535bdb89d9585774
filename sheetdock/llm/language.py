"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1/-1 bits. Each bit splits the languages into two classes
and is predicted by a linear classifier on hashed character n-grams. The predicted language is the
one whose codeword minimizes the loss against the predicted bits, with each bit weighted by its
training accuracy for that language. This makes decoding robust to a few misclassified bits.

Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if there
was no training data. Ties go to the language that sorts first and are flagged as ambiguous. Every
row gets a prediction regardless of its id. Texts are never truncated, extra columns are ignored,
and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.arrays import (
    GOLDEN_RATIO_64,
    texts_to_bytes,
    chunk_batches,
    segment_sums,
    split_words,
    bytes_to_texts,
)
from sheetdock.llm.columns import doc_id, text_or_empty
from sheetdock.llm.steps import Steps

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
N_FEATURES = 1 << FEATURE_BITS
# Distance in logits from each bit's decision boundary for a typical long text. A text with
# HALF_EVIDENCE_NGRAMS n-grams gets half this margin.
TYPICAL_LOGIT = 4.0
HALF_EVIDENCE_NGRAMS = 20

# Lowercases ASCII letters, maps other ASCII bytes to spaces and leaves non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte | 32) in ascii_lowercase else 32
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class _NgramBatch:
    """Hashed character n-grams for a batch of texts, extracted once per distinct word."""

    features: list[np.ndarray]
    word_bounds: np.ndarray
    word_at: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NgramBatch:
        """Extract the hashed n-gram features of ``texts``.

        ``features[n - 1][i]`` is the feature id of the n-gram starting at character i, or
        N_FEATURES if the n-gram crosses a word boundary.
        """
        data, offsets = texts_to_bytes(texts)
        words, text_bounds = split_words(
            bytes_to_texts(_CASE_FOLD_TABLE.take(data), offsets)
        )
        encoded_words = words.dictionary_encode()
        joined_words = " ".join(
            ["", *encoded_words.dictionary.to_pylist(), " " * (MAX_NGRAM_LENGTH - 1)]
        ).lower()
        code_points = np.frombuffer(joined_words.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        is_letter = code_points != ord(" ")
        word_bounds = np.flatnonzero(~is_letter)[: len(encoded_words.dictionary) + 1]

        n_chars = word_bounds[-1]
        features = []
        hashes = np.zeros(n_chars, np.uint64)
        in_word = np.ones(n_chars, bool)
        for shift in range(MAX_NGRAM_LENGTH):
            hashes = (hashes + code_points[shift : shift + n_chars]) * GOLDEN_RATIO_64
            feature_ids = (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
            features.append(
                np.where(
                    in_word if shift else is_letter[:n_chars], feature_ids, N_FEATURES
                )
            )
            if shift:
                in_word &= is_letter[shift : shift + n_chars]
        return cls(features, word_bounds, encoded_words.indices.to_numpy(), text_bounds)

    def counts(self) -> np.ndarray:
        occurrences = np.bincount(self.word_at, minlength=len(self.word_bounds) - 1)
        occurrences = np.repeat(occurrences, np.diff(self.word_bounds))
        return sum(
            np.bincount(feature_ids, occurrences, N_FEATURES + 1)
            for feature_ids in self.features
        )[:-1]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the rows of ``weights`` over the n-grams of each text."""
        char_sums = sum(
            weights.take(feature_ids, axis=0) for feature_ids in self.features
        )
        word_sums = segment_sums(char_sums, self.word_bounds)
        return segment_sums(word_sums.take(self.word_at, axis=0), self.text_bounds)


def build_codewords(n_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to five languages, otherwise rows of a Hadamard matrix."""
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= 5:
        bits = np.arange(1, 1 << max(n_languages - 1, 0)) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & language_ids
        )
    return np.where(bits & 1, 1, -1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained ECOC language classifier.

    ``weights`` has one column per bit, plus a final column that counts n-grams. ``trust`` holds
    the reliability weight of each bit in the codeword matrix ``code``.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def logits(self, texts: pa.Array) -> np.ndarray:
        sums = _NgramBatch.of(texts).sums(self.weights).astype(np.float64)
        return TYPICAL_LOGIT * sums[:, :-1] / (sums[:, -1:] + HALF_EVIDENCE_NGRAMS)

    def losses(self, texts: pa.Array) -> np.ndarray:
        """Return the weighted logistic loss of each text against each codeword."""
        logits = self.logits(texts)
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return (
            np.logaddexp(0, -logits) @ pos_weights.T
            + np.logaddexp(0, logits) @ neg_weights.T
        )


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit each bit's weights as the log ratio of n-gram rates between its two classes.

    Weights are rescaled so that the languages closest to the decision boundary score 1 and -1.
    """
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    rates = counts / totals
    weights = np.zeros((N_FEATURES + 1, codewords.shape[1] + 1), np.float32)
    weights[:-1, -1] = 1
    for bit, is_positive in enumerate((codewords > 0).T):
        smoothing = 0.5 / totals.mean()
        log_ratio = np.log(
            (rates[is_positive].mean(axis=0) + smoothing)
            / (rates[~is_positive].mean(axis=0) + smoothing)
        )
        mean_scores = rates @ log_ratio
        min_positive = mean_scores[is_positive].min()
        max_negative = mean_scores[~is_positive].max()
        half_gap = max((min_positive - max_negative) / 2, 1e-3)
        weights[:-1, bit] = (log_ratio - (min_positive + max_negative) / 2) / half_gap
    return weights


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_label: dict[int, np.ndarray] = {}
    for chunk in chunk_batches(batches, "text"):
        for label in pc.unique(chunk["label"]).to_pylist():
            texts = chunk["text"].filter(pc.equal(chunk["label"], label))
            counts_by_label[label] = (
                counts_by_label.get(label, 0) + _NgramBatch.of(texts).counts()
            )
    for label, counts in counts_by_label.items():
        feature_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "label": np.full(len(feature_ids), label),
                "feature": feature_ids,
                "n": counts[feature_ids],
            }
        )


def _evaluate_bit_classifiers(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        labels = chunk["label"].to_numpy()
        is_correct = model.logits(chunk["text"]) * model.code[labels] > 0
        yield pa.record_batch(
            {
                "label": labels,
                "right": pa.array(is_correct.tolist(), pa.list_(pa.bool_())),
            }
        )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def train_language_model(
    labelled_df: DataFrame, sample_per_language: int = 2000
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Languages with more than ``sample_per_language`` rows are downsampled by hash to about that
    many. N-grams are counted on the executors; only the aggregated counts, whose size matches the
    model's, are collected to the driver.
    """
    spark = labelled_df.sparkSession
    labelled_df = labelled_df.where(F.col("lang").isNotNull() & _has_letter())
    row_counts = dict(sorted(labelled_df.groupBy("lang").count().collect()))
    languages = list(row_counts)
    codewords = build_codewords(len(row_counts))
    counts = np.zeros((len(languages), N_FEATURES), np.float32)
    model = LanguageModel(
        languages,
        codewords,
        _fit_bit_classifiers(counts, codewords[:, :0]),
        np.ones(codewords.shape),
    )
    if len(languages) < 2:
        return model

    label = F.array_position(F.lit(languages), F.col("lang")) - 1
    hash_bucket = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(list(row_counts.values()))[label]
    )
    sample_df = labelled_df.where(hash_bucket < sample_per_language).select(
        label.alias("label"), "text"
    )
    with Steps(spark) as intermediates:
        sample_df = intermediates.store(
            sample_df.repartition(spark.sparkContext.defaultParallelism)
        )
        ngram_counts = sample_df.mapInArrow(
            _count_ngrams, "label bigint, feature bigint, n double"
        )
        ngram_counts = (
            ngram_counts.groupBy("label", "feature")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[ngram_counts["label"].to_numpy(), ngram_counts["feature"].to_numpy()] = (
            ngram_counts["n"].to_numpy()
        )
        model = replace(model, weights=_fit_bit_classifiers(counts, codewords))

        eval_df = sample_df.mapInArrow(
            partial(_evaluate_bit_classifiers, model=model),
            "label bigint, right array<boolean>",
        )
        eval_df = eval_df.select("label", F.posexplode("right").alias("bit", "right"))
        accuracy = (F.count_if("right") + 1) / (F.count("*") + 2)
        accuracies = np.full(codewords.shape, 0.5)
        for label_idx, bit, bit_accuracy in (
            eval_df.groupBy("label", "bit").agg(accuracy).collect()
        ):
            accuracies[label_idx, bit] = bit_accuracy
    return replace(model, trust=accuracies / accuracies.sum(axis=1, keepdims=True))


def _predict_languages(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    languages = pa.array([*model.languages, UNDETERMINED], pa.string())
    for chunk in chunk_batches(batches, "text", 1 << 19):
        # Pad with two sentinel columns in case there is no best or second-best language.
        losses = np.pad(
            model.losses(chunk["text"]), ((0, 0), (0, 2)), constant_values=1e9
        )
        losses[~chunk["has_letter"].to_numpy(zero_copy_only=False), :-2] = np.inf
        sorted_losses = np.sort(losses, axis=1)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": languages.take(losses.argmin(axis=1)),
                "score": np.exp(-sorted_losses[:, 0]),
                "lead": sorted_losses[:, 1] - sorted_losses[:, 0],
            }
        )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, min_margin: float = TYPICAL_LOGIT / 4
) -> DataFrame:
    """Classify each full text and return ``doc_id``, ``lang_pred``, ``score`` and ``ambiguous``.

    The score, from 0 to 1, is the weighted geometric mean of the codeword's bit probabilities.
    A prediction is ambiguous if the second-best loss exceeds the best by less than ``min_margin``.
    Codewords differ in half their bits, so the default is half the margin of a typical text.
    """
    texts_df = docs_df.select(
        doc_id().alias("doc_id"),
        text_or_empty().alias("text"),
        _has_letter().alias("has_letter"),
    )
    schema = "doc_id bigint, lang_pred string, score double, lead double"
    predictions_df = texts_df.mapInArrow(
        partial(_predict_languages, model=model), schema
    )
    return predictions_df.select(
        "doc_id", "lang_pred", "score", (F.col("lead") < min_margin).alias("ambiguous")
    )
