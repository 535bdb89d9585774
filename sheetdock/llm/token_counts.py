"""Token counting with a digest-keyed cache, so each distinct text is tokenized only once.

The cache is a Parquet table of ``(tokenizer, digest, n_tokens)``, partitioned by tokenizer digest.
Each run joins its text digests to the cache, tokenizes each distinct cache miss once and appends
the counts. The cache scan is prefiltered with a Bloom filter of the run's digests, so a small run
shuffles only the relevant entries. A failed append leaves no partial data, and it is safe for two
runs to append the same digest.

Null text is treated as empty. Every row gets a count, regardless of its id. Texts are never
truncated, other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.arrays import chunk_batches
from sheetdock.llm.columns import doc_id, text_or_empty
from sheetdock.llm.steps import Steps, store_result, write_table
from sheetdock.llm.vocabularies import Vocabulary
from sheetdock.operators.bloom import BloomFilter
from sheetdock.operators.joins import join_summary
from sheetdock.scratch import resolve_hadoop_path

TOKEN_COUNTS_SCHEMA = "digest binary, n_tokens bigint"


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    encode = None
    for chunk in chunk_batches(batches, "content"):
        encode = encode or vocabulary.encoder()
        counts = pa.array(map(len, encode(chunk["content"].to_pylist())), pa.int64())
        yield pa.record_batch({"digest": chunk["digest"], "n_tokens": counts})


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and a ``was_cached`` flag for each document.

    ``cache`` is the cache directory, created on first use. ``normalise`` is applied before hashing
    and tokenizing, for example to standardize line endings. By default the only change is replacing
    null with an empty string, since even whitespace affects the output of most tokenizers.
    """
    spark = docs.sparkSession
    partition_path = f"{cache}/tokenizer={vocabulary.digest}"

    def read_cache() -> DataFrame:
        file_system, path = resolve_hadoop_path(spark, partition_path)
        if not file_system.exists(path):
            return spark.range(0).select(
                F.lit(b"").alias("digest"), F.col("id").alias("n_tokens")
            )
        return spark.read.schema(TOKEN_COUNTS_SCHEMA).parquet(partition_path)

    contents = docs.select(
        doc_id().alias("doc_id"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        normalise(text_or_empty()).alias("content"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))

    with Steps(spark) as tables:
        digests = tables.store(contents.drop("content"))
        bloom_filter = BloomFilter.of(digests, "digest", digests.count())
        cached_counts = bloom_filter.sieve(read_cache(), "digest")
        cache_misses = tables.store(
            digests.select("digest")
            .distinct()
            .join(cached_counts, "digest", "left_anti")
        )
        if not cache_misses.isEmpty():
            # A small set of misses is broadcast to filter the scan; a large set is joined after
            # the texts are deduplicated.
            texts = contents.select("digest", "content").dropDuplicates(["digest"])
            texts = texts.join(cache_misses, "digest", "left_semi")
            counts = texts.mapInArrow(
                partial(_encode, vocabulary=vocabulary), TOKEN_COUNTS_SCHEMA
            )
            write_table(counts, partition_path, mode="append")
        cached_counts = bloom_filter.sieve(read_cache(), "digest")
        counts = cached_counts.groupBy("digest").agg(
            F.min("n_tokens").alias("n_tokens")
        )
        counts = counts.join(
            cache_misses.withColumn("missed", F.lit(True)), "digest", "left"
        )
        was_cached = F.col("missed").isNull().alias("was_cached")
        doc_counts = join_summary(digests, counts, ["digest"])
        return store_result(
            doc_counts.select("doc_id", "n_bytes", "n_tokens", was_cached)
        )
