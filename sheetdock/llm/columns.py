"""Document column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long")


def text_or_empty() -> Column:
    """Return the document text, treating null as an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> Column:
    """Return a document join key that works even if ids are null or shared by different texts."""
    return F.struct(doc_id().alias("doc_id"), F.xxhash64("text").alias("text_hash"))


def to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and ``row``, a struct that nests all columns to avoid name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and bind it for reuse in ``body``, including inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... count - 1, which is empty unless ``count`` is positive."""
    empty = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(empty)


def array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive scan (e.g. running sum or max) in log n passes, not n array copies."""

    def scan_step(acc: Column, stride: Column) -> Column:
        def combine_at_stride(x: Column, i: Column) -> Column:
            return F.when(i < stride, x).otherwise(combine(x, acc[i - stride]))

        return F.transform(acc, combine_at_stride)

    def scan(array: Column) -> Column:
        passes = index_range(F.ceil(F.log2(F.size(array) + 1)).cast("int"))
        strides = F.transform(passes, lambda exponent: F.pow(2, exponent).cast("int"))
        return F.aggregate(strides, F.coalesce(array), scan_step)

    # The conditional marks the elements as nullable, to match the type that each pass returns.
    return let(F.transform(values, lambda x: F.when(x.isNotNull(), x)), scan)
