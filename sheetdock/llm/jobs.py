"""Jobs that run each operator on the tables in a data directory with production settings.

Search jobs return their hits. All other jobs return one row per document or conversation, with
hashes instead of full texts so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.llm import (
    contamination,
    language,
    lexical_search,
    mixing,
    personal_data,
    quality,
    token_counts,
)
from sheetdock.llm.conversations import repair_conversations
from sheetdock.llm.minhash import SimilarityConfig
from sheetdock.llm.near_duplicates import group_near_duplicates
from sheetdock.llm.neighbours import SearchConfig, VectorIndex
from sheetdock.llm.repeated_bytes import remove_repeated_bytes
from sheetdock.llm.repeated_words import remove_repeated_words
from sheetdock.llm.steps import write_table
from sheetdock.llm.token_shards import Encoding, TokenShards
from sheetdock.llm.vocabularies import Vocabulary
from sheetdock.scratch import new_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 4096


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_training_encoding() -> Encoding:
    return Encoding(Vocabulary.read("word_bpe_49k.json"), end_id=1, by_word=True)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once in the corpus."""
    deduped_df = remove_repeated_words(read_documents(spark, data_dir), window=35)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte sequence that also occurs in a document with a smaller id."""
    return remove_repeated_bytes(read_documents(spark, data_dir), length=50).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by 5-word shingles (Jaccard >= 0.85) and keep each cluster's lowest id."""
    groups_df = group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )
    return groups_df.withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def token_files(
    spark: SparkSession, data_dir: str, shards: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, by default to shared scratch storage, and read it back."""
    docs_df = read_documents(spark, data_dir)
    token_shards = TokenShards.write(
        docs_df, load_training_encoding(), shards or new_scratch_folder(spark, "tokens")
    )
    return token_shards.documents(with_ids=False)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split and predict the language of every document."""
    docs_df = read_documents(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df.where(~is_held_out))
    )
    is_held_out = F.coalesce(is_held_out, F.lit(False)).alias("held_out")
    return predictions_df.select(
        "doc_id", is_held_out, "lang_pred", "score", "ambiguous"
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing a few word substitutions."""
    docs_df = read_documents(spark, data_dir)
    benchmark_df = read_benchmark(spark, data_dir)
    overlaps = F.col("overlaps")
    longest_overlap = F.array_max(
        F.transform(overlaps, lambda overlap: overlap.end - overlap.start)
    )
    return contamination.find_overlaps(docs_df, benchmark_df).select(
        "doc_id",
        (F.size(overlaps) > 0).alias("contaminated"),
        F.size(F.array_distinct(overlaps.item_id)).cast("long").alias("n_items"),
        F.coalesce(longest_overlap, F.lit(0)).cast("long").alias("longest_overlap"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data (PII) spans in every document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    base_kinds = [detector.kind for detector in personal_data.BASE_DETECTORS]
    return personal_data.scan_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("top_score"),
    )


def quality_rules(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Build the quality table and evaluate it against the base and web text policies.

    Writes two tables to the ``ledger`` directory: ``entries`` (the quality table) and
    ``ablations`` (how much data each rule filters out).
    """
    ledger = ledger or new_scratch_folder(spark, "quality")
    quality_df = quality.build_quality_table(
        read_documents(spark, data_dir), f"{ledger}/entries"
    )
    write_table(
        quality.compute_rule_ablations(quality_df, quality.WEB_POLICY),
        f"{ledger}/ablations",
    )
    return quality.apply_policy(quality_df, quality.WEB_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.accepts(F.col("failure_bits"))).alias("base_failed"),
        "kept",
        "failure_bits",
        "failed_rules",
        "policy_version",
    )


def cached_token_counts(
    spark: SparkSession, data_dir: str, cache: str | None = None
) -> DataFrame:
    """Count tokens per document, reusing ``cache`` from earlier runs or creating a new cache."""
    docs_df = read_documents(spark, data_dir)
    vocabulary = Vocabulary.read("piece_bpe_32k.model")
    counts_df = token_counts.count_tokens(
        docs_df, vocabulary, cache or new_scratch_folder(spark, "token-counts")
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, with source weights cycling through 5, 2 and 1."""
    docs_df = read_documents(spark, data_dir)
    weights = mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    plan_df = mixing.plan_mix(docs_df, weights, mixing.MixConfig(in_part=True))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def conversation_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's errors and find the minimum-cost edits that make it well-formed."""
    return repair_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    ).report()


def nearest_vectors(
    spark: SparkSession, data_dir: str, index: str | None = None
) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of those with ids divisible by 20."""
    vectors_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vector_index = VectorIndex.build(
        vectors_df, index or new_scratch_folder(spark, "vector-index")
    )
    return vector_index.search(vectors_df.where("vec_id % 20 = 0"), SearchConfig(k=20))


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs_df = read_documents(spark, data_dir)
    benchmark_df = read_benchmark(spark, data_dir)
    return lexical_search.search(docs_df, benchmark_df, k=10)


ALL_JOBS = (
    quality_rules,
    near_dedup,
    substring_dedup,
    suffix_array_dedup,
    decontamination,
    personal_data_spans,
    language_id,
    cached_token_counts,
    source_mix,
    token_files,
    conversation_repair,
    nearest_vectors,
    ranked_search,
)
