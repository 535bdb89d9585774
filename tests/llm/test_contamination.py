"""Test benchmark contamination detection against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from sheetdock.llm import contamination, jobs
from sheetdock.llm.contamination import MatchConfig, drop_contaminated, find_overlaps
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
    get_sample_dir,
    read_sample_rows,
)


def codes(text):
    normalized = re.sub("[ぁ-鿿]", r" \g<0> ", (text or "").lower())
    return np.array(
        [hash(word) for word in re.findall(r"[^\W_]+", normalized)], np.int64
    )


def overlaps(doc_hashes, item_hashes):
    window = min(len(item_hashes), 13)
    max_substitutions = 2 * window // 13
    if not np.isin(item_hashes, doc_hashes).sum() >= window - max_substitutions > 0:
        return False
    doc_windows = sliding_window_view(np.pad(doc_hashes, window), window)
    return any(
        ((doc_windows != w).sum(axis=1) <= max_substitutions).any()
        for w in sliding_window_view(item_hashes, window)
    )


def find_overlapping_items(rows, items):
    items = [(item_id, codes(text)) for item_id, text in items]
    for doc_id, text, *_ in rows:
        text = codes(text)
        yield doc_id, frozenset(
            item_id for item_id, item in items if overlaps(text, item)
        )


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(window=10, substitutions=3)]
)
def test_masks_tolerate_all_allowed_substitutions(matching):
    for window in range(1, matching.window + 1):
        max_substitutions = window * matching.substitutions // matching.window
        for substituted in combinations(range(window), max_substitutions):
            assert any(
                all(
                    shift + i not in substituted
                    for i, bit in enumerate(mask)
                    if bit == "1"
                )
                for mask in matching.masks_for(window)
                for shift in range(window - len(mask) + 1)
            )


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(frequent=0)], ids=["plain", "extended"]
)
def test_overlaps_match_brute_force_reference(spark, matching):
    rng = random.Random(5)
    items = [
        (i, generate_text(i, size))
        for i, size in enumerate([7, 8, 12, 13, 14, 40, 200, 1, 3, 5, 6])
    ]
    items += [
        items[4],
        (None, generate_text(50, 20)),
        (20, None),
        (21, ""),
        (22, generate_text(5, 25)),
    ]
    rows = make_edge_case_rows()
    for doc_id in range(400):
        words = (rng.choice(items)[1] or "").split()[rng.choice([0, 0, 1, 3]) :][:20]
        words = [word if rng.random() > 0.15 else "other" for word in words]
        leaked_text = rng.choice([" ", ", ", "*** "]).join(words)
        leaked_text = leaked_text.upper() if doc_id % 3 else leaked_text
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id + 99, doc_id % 4)} {leaked_text} {generate_text(doc_id + 999, doc_id % 3)}",
            )
        )
    actual = find_overlaps(
        documents(spark, rows), create_benchmark_df(spark, items), matching
    )
    actual = Counter(
        (row.doc_id, frozenset(o.item_id for o in row.overlaps))
        for row in actual.collect()
    )
    assert actual == Counter(find_overlapping_items(rows, items))
    assert 100 < sum(bool(item_ids) for _, item_ids in actual) < 300


def test_detects_short_and_cjk_items(spark):
    chinese_question = "小明有五个苹果，他吃了两个，又买了三个，现在有几个？"
    twelve_word_question = (
        "How many moons does the fourth planet of our solar system have?"
    )
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, "What is the capital city of France?"),
            (2, chinese_question),
            (3, twelve_word_question),
        ],
    )
    expected_by_text = {
        "Quiz: what is the capital city of France": [1],
        "What is the capital of Spain?": [],
        f"今天的作业{chinese_question}请认真回答": [2],
        chinese_question.replace("五", "六").replace("，", ""): [2],
        "小明有一个妹妹，现在有几岁？": [],
        twelve_word_question.replace("fourth", "fifth"): [3],
        twelve_word_question.replace("fourth", "fifth").replace("moons", "rings"): [],
    }
    overlaps_df = find_overlaps(
        documents(spark, list(enumerate(expected_by_text))), benchmark_df
    ).orderBy("doc_id")
    assert [ids for (ids,) in overlaps_df.select("overlaps.item_id").collect()] == list(
        expected_by_text.values()
    )


def test_common_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    hit_counts = []
    original_hits = contamination._hits

    def record_hit_count(*args):
        hits_df = original_hits(*args)
        hit_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(contamination, "_hits", record_hit_count)
    prefix = "which of the following is the most likely"
    items = [(i, f"{prefix} {generate_text(i, 12, 10**6)}") for i in range(1000)]
    rows = [
        (i, f"{generate_text(2000 + i, 9)} {prefix} {generate_text(3000 + i, 9)}")
        for i in range(500)
    ]
    overlaps_df = find_overlaps(
        documents(spark, [*rows, (-1, items[5][1])]), create_benchmark_df(spark, items)
    )
    assert collect_row_counts(
        overlaps_df.selectExpr("doc_id", "explode(overlaps.item_id)")
    ) == {(-1, 5): 1}
    assert hit_counts[0] < 2000


def test_reports_overlap_span_and_drops_contaminated_document(spark):
    item_text = generate_text(1, 30)
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(2, 10)} {item_text} {generate_text(3, 10)}"),
            (1, generate_text(4, 50)),
            (2, None),
        ],
    )
    benchmark_df = create_benchmark_df(spark, [(7, item_text)])
    assert collect_row_counts(
        find_overlaps(docs_df, benchmark_df).selectExpr("inline(overlaps)")
    ) == Counter([(7, 10, 40)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        [(1, generate_text(4, 50)), (2, None)]
    )


def test_job_matches_reference_on_sample_data(spark):
    expected = find_overlapping_items(read_sample_rows(), read_sample_rows("benchmark"))
    expected = Counter((doc_id, bool(items), len(items)) for doc_id, items in expected)
    assert (
        collect_row_counts(
            jobs.decontamination(spark, get_sample_dir()),
            "doc_id",
            "contaminated",
            "n_items",
        )
        == expected
    )


def test_empty_tables(spark):
    assert (
        find_overlaps(
            documents(spark, []),
            create_benchmark_df(spark, [(1, generate_text(1, 20))]),
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, make_edge_case_rows()), create_benchmark_df(spark, [])
    ).count() == len(make_edge_case_rows())
