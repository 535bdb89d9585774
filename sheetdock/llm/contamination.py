"""Detect benchmark contamination in documents using spaced seeds.

Texts are tokenized into lowercase runs of letters and digits, so matching ignores case and
punctuation. In scripts that are written without spaces, each character is a word. A document
overlaps an item if it contains a *window* of the item with at most 2 in 13 words substituted,
rounded down; words that fall outside the document count as substitutions. A window is 13
consecutive words, or all of a shorter item, so a one-word item matches wherever that word occurs.

A seed is a hash of the words at the 1 positions of a mask. For any placement of substitutions in a
window, at least one mask avoids them all, so the seed join has no false negatives. Documents are
scanned once to generate seeds, and a Bloom filter of the item seeds discards nearly all of them
during the scan. A seed shared by many items, such as a question stem, is extended with its rarest
context words to avoid pairing every document with every item. Each hit is then verified against
the surrounding words.

Null texts never match. Duplicate documents each get a result, and items are deduplicated. Texts are
never truncated, other columns are ignored or, where rows are returned, passed through unchanged,
and empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetdock.llm.columns import (
    index_range,
    to_keyed_rows,
    let,
    row_key,
    text_or_empty,
)
from sheetdock.llm.steps import Steps, store_result
from sheetdock.operators.bloom import BloomFilter
from sheetdock.operators.joins import join_summary

OVERLAPS_TYPE = "array<struct<item_id: bigint, start: int, end: int>>"
# Thai and Lao, Myanmar, Khmer, and the blocks of kana and Han characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}"
    r"\x{3000}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = rf"[a-z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{N}}]\p{{M}}*"
# Almost no corpus seed occurs in the benchmark, so the false positive rate must be very low.
_FILTER_BITS = 64


@dataclass(frozen=True)
class MatchConfig:
    """Overlap criteria and the seed mask families to search with, in order of preference.

    A seed is extended if it occurs more than ``frequent`` times across the items. This threshold
    affects performance only, not the result.
    """

    window: int = 13
    substitutions: int = 2
    families: tuple[tuple[str, ...], ...] = (("111111", "11001010011"), ("11011",))
    frequent: int = 4

    def allowed(self, window: Column) -> Column:
        """Return the maximum number of substitutions in a window of this length."""
        return F.floor(window * self.substitutions / self.window)

    def masks_for(self, window: int) -> tuple[str, ...]:
        """Return the first mask family that guarantees a hit in a window of this length.

        Falls back to the longest contiguous mask that does.
        """
        max_substitutions = window * self.substitutions // self.window
        for masks in self.families:
            placements = [
                {shift + i for i, bit in enumerate(mask) if bit == "1"}
                for mask in masks
                for shift in range(window - len(mask) + 1)
            ]
            mismatch_sets = combinations(range(window), max_substitutions)
            if all(
                any(positions.isdisjoint(mismatches) for positions in placements)
                for mismatches in mismatch_sets
            ):
                return masks
        return ("1" * (window // (max_substitutions + 1)),)


def _tokenize_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def _generate_seeds(
    tokenized: DataFrame, masks: Sequence[str], radius: int
) -> DataFrame:
    """Explode to one row per ``position`` in ``words`` and ``mask`` that fits, with its ``seed``.

    ``words`` is padded with ``radius`` empty strings at both ends.
    """
    words = F.col("words")
    position = F.col("position")
    padding = F.array_repeat(F.lit(""), radius)

    def hash_seed(mask: str) -> Column:
        selected = [
            F.get(words, position + radius + i)
            for i, bit in enumerate(mask)
            if bit == "1"
        ]
        in_bounds = position + len(mask) + 2 * radius <= F.size(words)
        return F.when(in_bounds, F.xxhash64(F.lit(int(mask, 2)), *selected))

    padded = tokenized.withColumn("words", F.concat(padding, words, padding))
    exploded = padded.withColumn(
        "position", F.explode(index_range(F.size(words) - 2 * radius))
    )
    seeds = exploded.select(
        "*", F.posexplode(F.array(*map(hash_seed, masks))).alias("mask", "seed")
    )
    return seeds.where("seed IS NOT NULL")


def _with_context_hashes(seeds: DataFrame, radius: int) -> DataFrame:
    """Replace ``words`` with ``around``: 16-bit hashes of the context words, null for padding."""
    context = F.slice("words", F.col("position") + 1, 2 * radius + 1)
    # The single-element explode makes Spark slice before copying the row, not copy all the words.
    sliced = seeds.withColumn("around", F.explode(F.array(context))).drop(
        "words", "mask"
    )
    hash_expr = (
        "transform(around, word -> IF(word = '', NULL, smallint(hash(word) >> 16)))"
    )
    return sliced.withColumn("around", F.expr(hash_expr))


def _extended_seeds() -> Column:
    """Hash the seed with each context word and its offset."""
    return F.expr(
        """array_compact(transform(
        around, (word, offset) -> IF(word IS NULL, NULL, xxhash64(seed, offset, word))))"""
    )


def _build_postings(item_seeds: DataFrame, matching: MatchConfig) -> DataFrame:
    """Build an inverted index keyed by ``token``: the seed, or its extensions if it is frequent.

    An overlap matches at least ``needed`` context words of a seed occurrence, so one match remains
    after dropping the ``needed`` - 1 most common extensions (prefix filtering).
    """
    with_counts = join_summary(item_seeds, item_seeds.groupBy("seed").count(), ["seed"])
    is_frequent = F.col("count") > matching.frequent
    extended = with_counts.where(is_frequent).withColumn(
        "token", F.explode(_extended_seeds())
    )
    by_frequency = Window.partitionBy("key", "position", "seed").orderBy(
        F.desc("count"), "token"
    )
    rarest = (
        join_summary(
            extended.drop("count"), extended.groupBy("token").count(), ["token"]
        )
        .withColumn("rarity", F.row_number().over(by_frequency))
        .where("rarity >= needed")
    )
    infrequent = with_counts.where(~is_frequent).withColumn("token", F.col("seed"))
    return infrequent.unionByName(rarest.drop("rarity")).selectExpr(
        "token",
        "key AS item",
        "position AS item_position",
        "around AS item_around",
        "needed",
    )


def _hits(
    steps: Steps, docs: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join document positions to item positions on ``token``, using the inverted index."""
    radius = matching.window - 1
    windows = [window for (window,) in items.select("window").distinct().collect()]
    families = {
        window: matching.masks_for(window) for window in windows or [matching.window]
    }
    masks = sorted({mask for family in families.values() for mask in family})
    predicates = (
        f"(window = {n} AND mask = {masks.index(m)})"
        for n in families
        for m in families[n]
    )
    min_matches = F.col("window") - matching.allowed(F.col("window"))
    item_seeds = _with_context_hashes(
        _generate_seeds(items, masks, radius).where(" OR ".join(predicates)), radius
    )
    item_seeds = steps.store(item_seeds.withColumn("needed", min_matches))
    postings = steps.store(_build_postings(item_seeds, matching))

    bloom_keys = postings.select("token").union(item_seeds.select("seed"))
    bloom = BloomFilter.of(bloom_keys, "token", bloom_keys.count(), _FILTER_BITS)
    bloom = replace(bloom, blocks=steps.store(bloom.blocks))
    tokenized = docs.select(
        row_key().alias("key"), _tokenize_words(text_or_empty()).alias("words")
    )
    candidates = _with_context_hashes(
        bloom.sieve(_generate_seeds(tokenized, masks, radius), "seed"), radius
    )
    probes = candidates.withColumn(
        "token", F.explode(F.array_prepend(_extended_seeds(), F.col("seed")))
    )
    return bloom.sieve(probes, "token").join(postings, "token")


def _find_candidate_alignments(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the item excerpts around each document ``key``'s hits, with their start offsets."""
    with Steps(docs.sparkSession) as steps:
        items = benchmark.select(
            F.col("item_id").cast("long").alias("item_id"),
            _tokenize_words(text_or_empty()).alias("words"),
        )
        window = F.least(F.size("words"), F.lit(matching.window))
        items = items.where("size(words) > 0").distinct().withColumn("window", window)
        items = steps.store_numbered(items, "key")

        offsets = range(2 * matching.window - 1)
        match_count = " + ".join(
            f"IF(around[{i}] = item_around[{i}], 1, 0)" for i in offsets
        )
        hits = (
            _hits(steps, docs, items, matching)
            .where(f"{match_count} >= needed")
            .groupBy(
                "key",
                "item",
                (F.col("position") - F.col("item_position")).alias("shift"),
            )
            .agg(
                F.min("item_position").alias("first"),
                F.max("item_position").alias("last"),
            )
        )

        excerpt_start = F.greatest(F.col("first") - matching.window, F.lit(0))
        alignment = F.struct(
            "item_id",
            (excerpt_start + F.col("shift")).alias("start"),
            F.slice(
                "words",
                excerpt_start + 1,
                F.col("last") + matching.window - excerpt_start,
            ).alias("excerpt"),
            "window",
        )
        aligned = hits.join(items.withColumnRenamed("key", "item"), "item")
        return store_result(
            aligned.groupBy("key").agg(F.collect_list(alignment).alias("alignments"))
        )


def _verify_alignments(
    text: Column, alignments: Column, matching: MatchConfig
) -> Column:
    def collect_overlaps(words: Column) -> Column:
        def verify_alignment(alignment: Column) -> Column:
            start = alignment.start
            window = alignment["window"]
            max_substitutions = matching.allowed(window)

            def find_matching_windows(matches: Column) -> Column:
                def is_within_tolerance(i: Column) -> Column:
                    return (
                        F.size(F.array_remove(F.slice(matches, i + 1, window), True))
                        <= max_substitutions
                    )

                return F.filter(
                    index_range(F.size(matches) - window + 1), is_within_tolerance
                )

            def to_span(window_starts: Column) -> Column:
                end = F.least(
                    start + F.array_max(window_starts) + window, F.size(words)
                )
                span = F.struct(
                    alignment.item_id.alias("item_id"),
                    F.greatest(start + F.array_min(window_starts), F.lit(0)).alias(
                        "start"
                    ),
                    end.alias("end"),
                )
                return F.when(F.size(window_starts) > 0, span)

            matches = F.transform(
                alignment.excerpt,
                lambda word, i: word.eqNullSafe(F.get(words, start + i)),
            )
            return let(let(matches, find_matching_windows), to_span)

        return F.sort_array(
            F.filter(
                F.transform(alignments, verify_alignment), lambda span: span.isNotNull()
            )
        )

    empty = F.array().cast(OVERLAPS_TYPE)
    return F.when(alignments.isNull(), empty).otherwise(
        let(_tokenize_words(text), collect_overlaps)
    )


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    overlaps = _verify_alignments(F.col("row.text"), F.col("alignments"), matching)
    joined = to_keyed_rows(docs, row_key()).join(
        _find_candidate_alignments(docs, benchmark, matching), "key", "left"
    )
    return joined.select("key", "row", overlaps.alias("overlaps"))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its ``overlaps``: ``item_id``, ``start`` and ``end`` (in words).

    ``benchmark`` has ``item_id`` and ``text`` columns, and may be of any size.
    """
    with_overlaps = _with_overlaps(docs.select("doc_id", "text"), benchmark, matching)
    return with_overlaps.select("key.doc_id", "overlaps")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows that do not overlap any benchmark item."""
    return (
        _with_overlaps(docs, benchmark, matching)
        .where("size(overlaps) = 0")
        .select("row.*")
    )
