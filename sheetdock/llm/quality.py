"""Rule-based quality filtering with a failure bitmask per document.

Scanning the texts is the expensive part, so it happens once: the quality table stores each
document's metrics and one bit per failed rule. A policy is a mask over those bits. Applying another
policy or running a rule ablation then reads only the quality table.

A null text is treated as empty: all its metrics are 0 and it fails ``too_short``. Documents are
evaluated independently of each other and of their ids, so duplicate rows give duplicate results.
Texts are never truncated, other columns are ignored (or passed through where input rows are
returned), and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.columns import (
    WORD_PATTERN,
    array_sum,
    doc_id,
    index_range,
    let,
    text_or_empty,
    words,
)
from sheetdock.llm.steps import store_result, write_table

REPEAT_WINDOW = 8

# Each rule is a predicate on a document's metrics that is true on failure. Its position here is its
# bit index, so append new rules at the end to keep stored quality tables valid.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 20,
    "repeated_passages": lambda m: 100 * m.n_repeat_words > 30 * m.n_words,
    "symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "repeated_lines": lambda m: (
        (100 * m.n_dup_lines > 30 * m.n_lines)
        & (100 * m.dup_line_chars > 30 * m.word_chars)
    ),
    "stutter": lambda m: 100 * m.n_stutter_words > 30 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 60 * m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 50 * m.word_chars,
    "odd_word_length": lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))

    def accepts(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_passages"))
WEB_POLICY = QualityPolicy(
    2,
    BASE_POLICY.rules
    + (
        "symbols",
        "repeated_lines",
        "stutter",
        "shouting",
        "few_letters",
        "odd_word_length",
    ),
)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def _total_length(texts: Column) -> Column:
    return F.length(F.concat_ws("", texts))


def _count_repeated_words(all_words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text."""

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return F.least(F.lit(REPEAT_WINDOW), F.get(starts, i + 1) - start)

        return array_sum(F.transform(starts, non_overlapping_length))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (prev_ngram.gram == ngram.gram) | (next_ngram.gram == ngram.gram)

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def build_ngram(i: Column) -> Column:
        gram = F.concat_ws(" ", F.slice(all_words, i + 1, REPEAT_WINDOW))
        return F.struct(gram.alias("gram"), i.alias("start"))

    def hash_pairs(values: Column, distance: int) -> Column:
        shifted = F.slice(values, distance + 1, F.size(values))
        return F.zip_with(values, shifted, lambda a, b: F.xxhash64(a, b))

    # Fast path: most texts have no repeats, and hashing four words per window is enough to show it.
    n_windows = F.greatest(F.size(all_words) - (REPEAT_WINDOW - 1), F.lit(0))
    fingerprints = let(
        hash_pairs(all_words, 3), lambda pairs: hash_pairs(pairs, REPEAT_WINDOW - 4)
    )
    all_distinct = (
        F.size(F.array_distinct(F.slice(fingerprints, 1, n_windows))) == n_windows
    )
    starts = let(
        F.sort_array(F.transform(index_range(n_windows), build_ngram)),
        find_duplicate_starts,
    )
    return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))


def _compute_metrics(parts: Column) -> Column:
    text = parts.text
    all_words = parts.words
    lines = parts.lines
    word_chars = _total_length(all_words)
    distinct_lines = F.array_distinct(lines)
    consecutive_repeats = F.filter(
        all_words, lambda word, i: word == F.get(all_words, i - 1)
    )
    metrics = {
        "n_words": F.size(all_words),
        "word_chars": word_chars,
        "n_symbols": _count_characters(text, r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(distinct_lines),
        "n_repeat_words": _count_repeated_words(all_words),
        "n_lines": F.size(lines),
        "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
        "n_stutter_words": F.size(consecutive_repeats),
        "n_letters": word_chars
        - _count_characters(text, r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
    }
    return F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )


def evaluate_quality(text: Column) -> Column:
    """Return a struct of the text's ``measurements`` and ``failure_bits``."""

    def apply_rules(metrics: Column) -> Column:
        bits = [
            fails(metrics).cast("long") * RULE_BITS[name]
            for name, fails in RULES.items()
        ]
        failure_bits = sum(bits, F.lit(0))
        return F.struct(
            metrics.alias("measurements"), failure_bits.alias("failure_bits")
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(
        text.alias("text"), words(text).alias("words"), lines.alias("lines")
    )
    return let(let(parts, _compute_metrics), apply_rules)


def build_quality_table(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Evaluate every rule and store ``doc_id``, the metrics and ``failure_bits``.

    The table is written to the new directory ``path`` if given, otherwise to the shared directory.
    """
    evaluated = docs.select(
        doc_id().alias("doc_id"), evaluate_quality(text_or_empty()).alias("entry")
    )
    quality_table = evaluated.select(
        "doc_id", "entry.measurements.*", "entry.failure_bits"
    )
    return write_table(quality_table, path) if path else store_result(quality_table)


def apply_policy(
    quality_table: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """Add ``kept``, the ``policy_version`` and the policy's comma-separated ``failed_rules``."""
    bits = F.col("failure_bits")
    failed_rules = [
        F.when(bits.bitwiseAND(RULE_BITS[name]) != 0, name) for name in policy.rules
    ]
    return quality_table.withColumns(
        {
            "kept": policy.accepts(bits),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )


def compute_rule_ablations(
    quality_table: DataFrame, policy: QualityPolicy = WEB_POLICY
) -> DataFrame:
    """For each rule, count failing documents and the documents and words it alone would reject.

    The latter are what the policy would recover by dropping the rule, or lose by adding it.
    """
    counts_by_bitmask = quality_table.groupBy("failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rules = F.create_map(*(F.lit(item) for pair in RULE_BITS.items() for item in pair))
    bits, bit = F.col("failure_bits"), F.col("bit")
    fails_rule = bits.bitwiseAND(bit) != 0
    is_sole_failure = bits.bitwiseAND(bit.bitwiseOR(policy.mask)) == bit
    return (
        counts_by_bitmask.select("*", F.explode(rules).alias("rule", "bit"))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("long") * F.col("n_docs")).alias("n_failed"),
            F.sum(is_sole_failure.cast("long") * F.col("n_docs")).alias("n_decided"),
            F.sum(is_sole_failure.cast("long") * F.col("n_words")).alias(
                "words_decided"
            ),
        )
    )


def filter_by_policy(docs: DataFrame, policy: QualityPolicy = WEB_POLICY) -> DataFrame:
    """Return the rows that the policy accepts, in a single pass without a shuffle."""
    return docs.where(policy.accepts(evaluate_quality(text_or_empty()).failure_bits))
