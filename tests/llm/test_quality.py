"""Tests for the quality metrics table against a pure-Python reference."""

from collections import Counter

from sheetdock.llm import jobs, quality
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Synthetic low-quality texts, each keyed by a rule it fails.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 19),
    "repeated_passages": f"{generate_text(2, 20)} {generate_text(3, 50)} {generate_text(2, 20)}",
    "symbols": " | ".join(generate_text(4, 40).split()),
    "repeated_lines": "\n".join(
        f"{generate_text(5, 6)}\n{generate_text(line, 1)}" for line in range(10, 20)
    ),
    "stutter": " ".join(
        f"{word} {word} {word}" for word in generate_text(6, 20).split()
    ),
    "shouting": generate_text(7, 40).upper(),
    "few_letters": " ".join(map(str, range(1000, 1040))),
    "odd_word_length": " ".join(word * 5 for word in generate_text(8, 40).split()),
}


def measured(row):
    text = row[1] or ""
    words = tuple(split_words(row[1]))
    lines = [line for line in text.split("\n") if split_words(line)]
    ngram_counts = Counter(words[i : i + 8] for i in range(len(words) - 7))
    repeated_positions = {
        i + k
        for i in range(len(words) - 7)
        if ngram_counts[words[i : i + 8]] > 1
        for k in range(8)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        row[0],
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    repetitive_texts = [
        "a " * 8,
        "a " * 9,
        "a b " * 30,
        "x\n\n \nx\r\nx\n \nx",
        generate_text(9, 3000, vocabulary=2),
    ]
    rows = [
        *enumerate([*LOW_QUALITY_TEXTS.values(), *repetitive_texts]),
        *make_edge_case_rows(),
    ]
    assert collect_row_counts(
        quality.build_quality_table(documents(spark, rows)), *BASE_COLUMNS
    ) == Counter(map(measured, rows))


def test_rules_reject_low_quality_text_and_accept_prose(spark):
    docs_df = documents(
        spark, [*enumerate(LOW_QUALITY_TEXTS.values()), (99, generate_text(0, 20))]
    )
    results_by_id = {
        row.doc_id: row
        for row in quality.apply_policy(quality.build_quality_table(docs_df)).collect()
    }
    for doc_id, rule in enumerate(LOW_QUALITY_TEXTS):
        assert (
            rule in results_by_id[doc_id].failed_rules.split(",")
            and not results_by_id[doc_id].kept
        )
    assert results_by_id[99].kept and results_by_id[99].failure_bits == 0
    filtered_df = quality.filter_by_policy(docs_df)
    assert filtered_df.columns == docs_df.columns and collect_row_counts(
        filtered_df, "doc_id"
    ) == Counter([(99,)])


def test_ablation_counts_match_policy_with_rule_removed(spark, tmp_path):
    rows = [
        *enumerate([*LOW_QUALITY_TEXTS.values(), LOW_QUALITY_TEXTS["shouting"], "A B"]),
        *make_edge_case_rows(),
    ]
    quality.build_quality_table(documents(spark, rows), str(tmp_path / "ledger"))
    quality_df = spark.read.parquet(str(tmp_path / "ledger"))

    def count_passing(rules):
        return (
            quality.apply_policy(quality_df, quality.QualityPolicy(3, tuple(rules)))
            .where("kept")
            .count()
        )

    ablations = quality.compute_rule_ablations(quality_df).collect()
    assert {row.rule for row in ablations} == set(quality.RULES)
    baseline_count = count_passing(quality.RULES)
    for row in ablations:
        assert (
            row.n_decided
            == count_passing(set(quality.RULES) - {row.rule}) - baseline_count
        )
        assert row.n_failed == len(rows) - count_passing([row.rule])


def test_quality_job_matches_labels_on_sample_data(spark):
    result_df = jobs.quality_rules(spark, get_sample_dir())
    assert collect_row_counts(result_df, *BASE_COLUMNS) == Counter(
        map(measured, read_sample_rows())
    )
    labels = {doc_id: is_good for doc_id, is_good, _ in read_sample_rows("labels")}
    rows = result_df.collect()
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0


def test_empty_input_returns_no_rows(spark):
    quality_df = quality.build_quality_table(documents(spark, []))
    assert (
        quality_df.collect()
        == quality.compute_rule_ablations(quality_df).collect()
        == []
    )
