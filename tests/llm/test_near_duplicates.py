"""Tests for near-duplicate grouping against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from sheetdock.llm import jobs, jobs_sql, near_duplicates
from sheetdock.llm.components import connected_components
from sheetdock.llm.minhash import SimilarityConfig
from sheetdock.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from sheetdock.llm.steps import Steps
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    query_sample_data,
    get_sample_dir,
    read_sample_rows,
)


def extract_shingles(text):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))} - {()}


def compute_exact_groups(rows, threshold):
    shingle_sets, labels = [extract_shingles(row[1]) for row in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ) >= Fraction(threshold):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, shingles, row_label in zip(rows, shingle_sets, labels):
        ids = [
            other[0]
            for other, label in zip(rows, labels)
            if label == row_label and other[0] is not None
        ]
        yield row[0], len(shingles), min(ids, default=None)


def make_similar_rows():
    """Build a near-duplicate cluster, a sliding-window chain and similar texts below the threshold."""
    rng = random.Random(2)
    original = generate_text(1, 120).split()
    stream = generate_text(2, 700).split()
    template = generate_text(3, 100)
    texts = []
    for _ in range(150):
        edited = list(original)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 4])):
            edited[rng.randrange(120)] = generate_text(rng.randrange(12), 1)
        texts.append(" ".join(edited))
    texts += [" ".join(stream[start : start + 150]) for start in range(0, 550, 9)]
    texts += [
        f"{template} {generate_text(100 + i // 2, 14)} {generate_text(i, i % 5)}"
        for i in range(60)
    ]
    texts += [
        "Two Words",
        "two\twords",
        "TWO WÖRDS",
        "two wörds",
        "two",
        "two words more",
    ]
    # This pair shares 17 of 20 shingles, which is exactly at the threshold.
    texts += [" ".join(generate_text(7, 24).split()[:size]) for size in (24, 21)]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.mark.parametrize(
    "threshold, cell_weight", [("0.85", 200_000), ("0.85", 4000), ("0.8", 1500)]
)
def test_groups_match_all_pairs_reference(spark, threshold, cell_weight):
    rows = make_similar_rows()
    groups_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(float(threshold)), cell_weight
    )
    assert collect_row_counts(groups_df) == Counter(
        compute_exact_groups(rows, threshold)
    )


def test_near_dedup_job_matches_reference_on_sample_data(spark):
    expected = Counter(
        (*row, row[0] == row[2])
        for row in compute_exact_groups(read_sample_rows(), "0.85")
    )
    assert collect_row_counts(jobs.near_dedup(spark, get_sample_dir())) == expected
    assert query_sample_data(jobs_sql.NEAR_DUPLICATE_GROUPS_SQL) == expected


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, text + " more"),
        (2, text + " more"),
        (None, text),
        (5, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df, "doc_id", "text") == Counter(
        [(2, text + " more"), (5, None), (6, None)]
    )


def test_skips_comparing_documents_that_share_only_a_template(spark, monkeypatch):
    # Make any task that compares a block fail.
    monkeypatch.setattr(near_duplicates, "link_block", None)
    rows = [
        (i, f"{generate_text(0, 150)} {generate_text(i, 45)}") for i in range(1, 200)
    ]
    groups_df = group_near_duplicates(documents(spark, rows))
    assert collect_row_counts(groups_df, "doc_id", "component_id") == Counter(
        (i, i) for i in range(1, 200)
    )


def make_templated_documents(count, n_values):
    """Build documents from a six-slot template, with each slot value shared by many documents."""
    rng = random.Random(5)
    slots = [
        [
            f"{generate_text(slot, 30)} {generate_text(1000 * (slot + 1) + value, 3)}"
            for value in range(n_values)
        ]
        for slot in range(6)
    ]
    return [(i, " ".join(map(rng.choice, slots))) for i in range(count)]


def test_groups_templated_documents_sharing_most_slot_values(spark):
    templated_rows = make_templated_documents(400, 14)
    rows = [(i, " ".join(text.split()[i % 4 * 3 :])) for i, text in templated_rows]
    expected = Counter(compute_exact_groups(rows, "0.85"))
    assert 200 < len({group for *_, group in expected}) < 390
    assert (
        collect_row_counts(
            group_near_duplicates(documents(spark, rows), SimilarityConfig(0.85), 6000)
        )
        == expected
    )


def test_comparison_input_scales_linearly_for_templated_documents(spark, monkeypatch):
    original_compare = near_duplicates._compare
    assignment_counts = Counter()

    def spy_on_compare(intermediates, assignments_df, *args):
        assignment_counts[n_docs] += assignments_df.count()
        return original_compare(intermediates, assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare", spy_on_compare)
    for n_docs in 3000, 6000:
        group_near_duplicates(
            documents(spark, make_templated_documents(n_docs, 100)),
            SimilarityConfig(0.85),
        )
    assert (
        assignment_counts[3000] < 8 * 3000
        and assignment_counts[6000] < 2.2 * assignment_counts[3000]
    )


def make_near_duplicates(count):
    """Yield copies of one text with a few words replaced; some differ too much to match any other."""
    rng = random.Random(4)
    original = generate_text(1, 120).split()
    for i in range(count):
        edited = list(original)
        for position in rng.sample(range(120), rng.choice([1, 1, 1, 2, 3])):
            edited[position] = f"edit{i}"
        yield i, " ".join(edited)


def track_shingle_join_counts(spark, monkeypatch) -> list[int]:
    """Patch DataFrame.join and return a list that records the row count of each shingle join."""
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_join = dataframe_cls.join

    def spy_on_join(left, right, on=None, how=None):
        joined_df = original_join(left, right, on, how)
        if isinstance(on, str) and on == "shingle":
            row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(dataframe_cls, "join", spy_on_join)
    return row_counts


def test_common_shingles_are_excluded_from_join(spark, monkeypatch):
    rows = list(make_near_duplicates(300))
    join_counts = track_shingle_join_counts(spark, monkeypatch)
    groups_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85), 20_000
    )
    assert collect_row_counts(groups_df) == Counter(compute_exact_groups(rows, "0.85"))
    assert join_counts and sum(join_counts) < len(rows)


def test_postings_are_independent_of_common_shingle_limits(spark, monkeypatch):
    texts = [
        text
        for _, text in [*make_templated_documents(100, 4), *make_near_duplicates(60)]
    ]
    rows = [
        (node, text, len(extract_shingles(text))) for node, text in enumerate(texts)
    ]
    members_df = spark.createDataFrame(rows, "node long, text string, n_shingles long")
    postings = []
    for max_rare_doc_freq, max_common_shingles in (
        (len(rows), 1 << 18),
        (1, 1 << 18),
        (1, 400),
    ):
        monkeypatch.setattr(near_duplicates, "FEW_HOLDERS", max_rare_doc_freq)
        monkeypatch.setattr(near_duplicates, "MOST_COMMON", max_common_shingles)
        with Steps(spark) as intermediates:
            postings.append(
                collect_row_counts(
                    near_duplicates._build_rare_shingle_postings(
                        intermediates, members_df, SimilarityConfig(0.85)
                    )
                )
            )
    assert postings[0] and postings[0] == postings[1] == postings[2]


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_collision_rate_matches_jaccard_similarity():
    config, collision_rates = SimilarityConfig(), []
    for seed in range(200):
        words = generate_text(seed, 104, 10**6).split()
        shingle_sets = config.shingle_sets(
            pa.array([" ".join(words), " ".join(words[:84])])
        )
        a, b = config.signatures(shingle_sets)
        assert (a == b).sum() >= config.min_collisions
        collision_rates.append((a == b).mean())
    assert sum(collision_rates) / len(collision_rates) == pytest.approx(0.8, abs=0.01)


def test_long_chain_forms_one_connected_component(spark):
    nodes = list(range(60))
    random.Random(3).shuffle(nodes)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (70, 71), (80, 80)], "a long, b long"
    )
    with Steps(spark) as intermediates:
        roots = collect_row_counts(connected_components(intermediates, edges_df))
    assert roots == Counter([*((node, 0) for node in range(1, 60)), (71, 70)])
