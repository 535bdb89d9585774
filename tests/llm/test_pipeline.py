"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from sheetdock.llm import jobs, mixing
from sheetdock.llm.steps import store_result
from sheetdock.llm.token_shards import TokenShards
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_near_duplicates import (
    track_shingle_join_counts,
    compute_exact_groups,
    make_near_duplicates,
)

LEAKED_TEXT = generate_text(50, 30)


def write_input_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, LEAKED_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_rows = [
        (i, generate_text(100 + i, 100), "en", f"source{i % 3}") for i in range(30)
    ]
    bad_rows = [
        (40, "too short"),
        (41, clean_rows[3][1] + " again"),
        (42, f"{generate_text(7, 60)} {LEAKED_TEXT}"),
    ]
    data_dir = write_input_tables(spark, tmp_path, clean_rows + bad_rows)
    docs_df, ids_by_stage = jobs.read_documents(spark, data_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = store_result(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [[*range(30), 41, 42], [*range(30), 42], [*range(30)]]
    source_counts = Counter(doc_id % 3 for doc_id in ids_by_stage[3])
    assert source_counts.total() == 30
    assert all(
        abs(source_counts[source] - 30 * weight / 8) < 1
        for source, weight in enumerate((5, 2, 1))
    )

    output_df = corpus_pipeline.run(spark, data_dir)
    assert collect_row_counts(output_df, "doc_id") == Counter(
        (doc_id,) for doc_id in ids_by_stage[3]
    )
    shards = TokenShards(spark, output_df.first().shards)
    assert collect_row_counts(shards.documents(with_ids=False)) == collect_row_counts(
        output_df.drop("shards")
    )


def test_deduplicates_large_cluster_without_joining_common_shingles(spark, monkeypatch):
    rows = list(make_near_duplicates(700))
    join_counts = track_shingle_join_counts(spark, monkeypatch)
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "")
    component_ids = {
        component_id for *_, component_id in compute_exact_groups(rows, "0.8")
    }
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        (component_id,) for component_id in component_ids
    )
    assert join_counts and sum(join_counts) < len(rows)


def test_every_token_stream_prefix_preserves_source_proportions(spark, tmp_path):
    rows = [(i, generate_text(i, 50), "en", f"source{i // 40}") for i in range(120)]
    output_df = corpus_pipeline.write_tokens(
        spark, documents(spark, rows + rows[:40]), str(tmp_path)
    )
    ids = [row.doc_id for row in output_df.orderBy("start").collect()]
    source_counts = Counter()
    for doc_id in ids:
        source_counts[doc_id // 40] += 1
        assert all(
            abs(source_counts[s] - source_counts.total() * w / 4) < 2
            for s, w in enumerate((2, 1, 1))
        )
    assert sorted([doc_id for doc_id in ids if doc_id < 40][:40]) == list(range(40))


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows()
    data_dir = write_input_tables(spark, tmp_path, rows)
    docs_df = jobs.read_documents(spark, data_dir)
    filtered_df, deduped_df, decontaminated_df, mixed_df, tokens_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )

    def count_rows_at(*indices):
        return collect_row_counts(documents(spark, [rows[i] for i in indices]))

    assert collect_row_counts(filtered_df) == count_rows_at(4, 5, 6, 7, 8, 10)
    assert collect_row_counts(deduped_df) in [
        count_rows_at(0, 1, 2, 3, 4, 6, duplicate_index, 9, 10, 11)
        for duplicate_index in (7, 8)
    ]
    assert LEAKED_TEXT in rows[10][1][50_000:] and collect_row_counts(
        decontaminated_df
    ) == count_rows_at(*range(10), 11)
    assert set(collect_row_counts(mixed_df)) <= set(
        count_rows_at(3, 4, 6, 7, 8, 10, 11)
    )
    plan = mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, jobs.SOURCE_WEIGHTS)
    ).collect()
    planned_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        planned_counts
        and collect_row_counts(mixed_df, "doc_id", "source") == planned_counts
    )
    encoded_texts = jobs.load_training_encoding().vocabulary.encoder()(
        [row[1] or "" for row in rows]
    )
    expected_counts = Counter(
        (row[0], len(token_ids) + 1) for row, token_ids in zip(rows, encoded_texts)
    )
    assert collect_row_counts(tokens_df, "doc_id", "n_tokens") == expected_counts


def test_each_stage_handles_empty_input(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, [])
    docs_df = jobs.read_documents(spark, data_dir)
    assert all(
        stage(spark, docs_df, data_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
