"""Five-stage pipeline that turns raw documents into token shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last preserve the input schema.
Every stage processes texts without truncation, passes other columns through unchanged regardless of
their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetdock.llm import contamination, jobs, mixing, near_duplicates, quality
from sheetdock.llm.minhash import SimilarityConfig
from sheetdock.llm.steps import Steps, store_result
from sheetdock.llm.token_shards import TokenShards
from sheetdock.scratch import new_scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a web text quality rule, including null and empty texts.

    The rules depend only on the text, so duplicate rows are either all kept or all dropped.
    """
    return quality.filter_by_policy(docs, quality.WEB_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates sharing 80% of their five-word shingles.

    The smallest id is kept (nulls last), with ties broken by the smallest text hash. Rows with the
    same id and text are deduplicated. Otherwise, texts with no words never count as duplicates.
    """
    return near_duplicates.drop_near_duplicates(
        docs, SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return contamination.drop_contaminated(docs, jobs.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, using the input's total word count as the budget.

    A row can be sampled up to three times. Texts are never truncated, and those with no words are
    excluded. A null source is its own group, and duplicate rows count as separate documents. Ties
    are broken by hash, so the sample is deterministic.
    """
    return mixing.sample_mix(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row's token ids to shards in the shared directory and return their locations.

    Rows are ordered by fair queueing, so source proportions hold even if training stops early.
    A null or empty text yields only the end-of-text token, and duplicate rows are spread apart.
    """
    encoding = jobs.load_training_encoding()
    output_dir = new_scratch_folder(spark, "tokens")
    with Steps(spark) as intermediates:
        scheduled_df = intermediates.store(mixing.with_finish_times(docs))
        shards = TokenShards.write(
            scheduled_df, encoding, output_dir, order_by="finish"
        )
    return shards.documents(with_ids=False).withColumn("shards", F.lit(shards.path))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = jobs.read_documents(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            # Delete each stage's intermediate input as soon as its output is written.
            with stack.pop_all():
                docs = stack.enter_context(Steps(spark)).store(
                    stage(spark, docs, sf_dir)
                )
        return store_result(last_stage(spark, docs, sf_dir))
