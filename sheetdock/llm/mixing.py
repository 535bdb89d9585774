"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, shuffled with a seed and possibly repeated for several epochs.
A document's virtual finish time is its source's cumulative word count up to and including that
document, divided by the source's target. All queues are merged by finish time and truncated at the
word budget, so every prefix of the mix preserves the source proportions. With whole documents, a
source misses its target by about one document. If the document at the cutoff is truncated instead,
the source meets its target to within a few words.

A document's size is its word count; documents with no words or a null text are never sampled. A
null source is treated like any other source. Duplicate rows count as separate documents. Ties are
broken by hashes of id and text, so the mix is deterministic regardless of input partitioning. Texts
are read in full regardless of length. Other columns are ignored, or passed through unchanged where
input rows are returned. Empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.functions.sql import quoted
from sheetdock.llm.columns import WORD_PATTERN, to_keyed_rows, row_key, text_or_empty
from sheetdock.llm.steps import Steps, store_result, sum_column
from sheetdock.operators.joins import join_summary


@dataclass(frozen=True)
class MixConfig:
    """Settings for sampling a mix.

    ``budget_share`` is the word budget as a fraction of the corpus, and ``max_epochs`` caps the
    passes over each source. With ``in_part``, the last document of each source is truncated to fit
    the source's target.
    """

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    in_part: bool = False


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _row_fingerprint(docs: DataFrame) -> Column:
    """Return a fingerprint that matches for two rows only if all their columns match."""
    other_columns = F.struct(*(quoted(name) for name in docs.columns if name != "text"))
    return F.struct(
        row_key().alias("doc"), F.xxhash64(F.to_json(other_columns)).alias("others")
    )


def _shuffle_key(config: MixConfig) -> Column:
    """Return the seeded hash that orders documents within their source's queue."""
    return F.xxhash64(F.lit(config.seed), "key.doc")


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, in code point order with nulls last."""
    with Steps(docs.sparkSession) as steps:
        sources = docs.select("source").distinct().withColumn("one", F.lit(1))
        ranked = steps.running_total(sources, "one", [F.col("source").asc_nulls_last()])
        weight = F.array(*map(F.lit, weight_cycle))[
            (F.col("total") - 1) % len(weight_cycle)
        ]
        return store_result(
            ranked.select("source", weight.cast("double").alias("weight"))
        )


def _allocate_budget(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the shortfall of exhausted sources."""
    weight = F.col("weight")
    capacity = max_epochs * F.col("source_size")
    words_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = weight * words_per_weight > capacity
        n_exhausted, exhausted_words, remaining_weight = sources.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if n_exhausted == prev_n_exhausted or not remaining_weight:
            break
        words_per_weight = max(
            words_per_weight, (budget - (exhausted_words or 0)) / remaining_weight
        )
        prev_n_exhausted = n_exhausted
    target = F.least(weight * words_per_weight, capacity.cast("double"))
    return sources.select("queue", "source_size", target.alias("target"))


def _build_schedule(
    steps: Steps, docs: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the numbered documents with their targets, and the ``words`` of each sampled copy."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = docs.select(
        _row_fingerprint(docs).alias("key"),
        _source_join_key().alias("queue"),
        word_count.alias("size"),
    )
    doc_sizes = steps.store_numbered(doc_sizes, "row_no")
    weights = weights.groupBy(_source_join_key().alias("queue")).agg(
        F.sum("weight").alias("weight")
    )
    sources = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = sources.join(weights, "queue", "left")
    sources = steps.store(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    budget = round(config.budget_share * sum_column(sources, "source_size"))
    targets = _allocate_budget(sources, budget, config.max_epochs)

    shuffled = doc_sizes.where("size > 0").withColumn("lot", _shuffle_key(config))
    queued = steps.running_total(
        shuffled, "size", ["lot", "key.others", "row_no"], per=["queue"]
    )
    start_offset = (
        F.col("epoch") * F.col("source_size") + F.col("total") - F.col("size")
    )
    remaining_words = F.round("target").cast("long") - start_offset
    words = F.least("size", remaining_words) if config.in_part else F.col("size")
    candidates = (
        queued.join(targets.where("target > 0"), "queue")
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
        )
        .withColumns(
            {"words": words, "finish": (start_offset + words) / F.col("target")}
        )
        .where("words > 0")
        .select("row_no", "key", "queue", "size", "words", "lot", "finish")
    )
    merged = steps.running_total(
        steps.store(candidates), "words", ["finish", "lot", "queue"]
    )
    scheduled = merged.withColumn("position", F.col("total") - F.col("words"))
    if config.in_part:
        scheduled = scheduled.withColumn(
            "words", F.least("words", budget - F.col("position"))
        )
    sampled = scheduled.where(f"words > 0 AND position + words <= {budget}")
    return doc_sizes.join(targets, "queue"), sampled


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many times each document is sampled into the mix.

    ``weights`` has ``source`` and ``weight``; sources without a positive weight are not sampled.
    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, ``copies``
    and ``taken``, the total word count across those copies.
    """
    with Steps(docs.sparkSession) as steps:
        doc_sizes, sampled = _build_schedule(
            steps, docs.select("doc_id", "text", "source"), weights, config
        )
        sample_counts = sampled.groupBy("row_no").agg(
            F.expr("count(*) copies"), F.expr("sum(words) taken")
        )
        plan = doc_sizes.join(sample_counts, "row_no", "left").fillna(
            {"copies": 0, "taken": 0}
        )
        metric_columns = ["size", "source_size", "target", "copies", "taken"]
        return store_result(
            plan.select("key.doc.doc_id", "queue.source", *metric_columns)
        )


def sample_mix(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    position_col: str | None = None,
) -> DataFrame:
    """Return the mix, with each row of ``docs`` repeated once per sampled copy.

    A partially sampled text is truncated after its last sampled word. If ``position_col`` is given,
    a column of that name is added or replaced, holding the row's word offset in the mix.
    """
    with Steps(docs.sparkSession) as steps:
        _, sampled = _build_schedule(steps, docs, weights, config)
        sampled = store_result(sampled.select("key", "size", "words", "position"))
    mixed = (
        to_keyed_rows(docs, _row_fingerprint(docs))
        .dropDuplicates(["key"])
        .join(sampled, "key")
    )
    row = F.col("row")
    if config.in_part:
        truncated_text = F.regexp_substr(
            row.text, F.format_string(r"(?:\s*+\S++){%d}+", "words")
        )
        row = row.withField(
            "text", F.when(F.expr("words < size"), truncated_text).otherwise(row.text)
        )
    if position_col:
        row = row.withField(quoted(position_col), F.col("position"))
    return mixed.select(row.alias("row")).select("row.*")


def with_finish_times(mix: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Compute finish times that restore a fair order to a mix, e.g. one read back from a table.

    Returns each row's ``doc_id``, ``text`` and ``finish``, the cumulative fraction of its source's
    bytes up to and including that row. When sorted by ``finish``, every prefix preserves the source
    proportions, and a document repeats only after all other documents of its source.
    """
    docs = mix.select("doc_id", "text", "source")
    n_bytes = F.octet_length(text_or_empty()) + 1
    doc_sizes = docs.select(
        _row_fingerprint(docs).alias("key"),
        _source_join_key().alias("queue"),
        n_bytes.alias("size"),
    )
    with Steps(mix.sparkSession) as steps:
        copy_counts = steps.store(doc_sizes.groupBy("key", "queue", "size").count())
        epochs = copy_counts.select(
            "*", F.explode(F.sequence(F.lit(1), "count")).alias("epoch")
        )
        queued = steps.running_total(
            epochs, "size", ["epoch", _shuffle_key(config)], per=["queue"]
        )
        source_sizes = epochs.groupBy("queue").agg(F.sum("size").alias("source_size"))
        finish_times = join_summary(queued, source_sizes, ["queue"])
        finish_times = store_result(
            finish_times.selectExpr("key", "total / source_size AS finish")
        )
    keyed_rows = to_keyed_rows(docs, _row_fingerprint(docs)).dropDuplicates(["key"])
    return keyed_rows.join(finish_times, "key").select(
        "row.doc_id", "row.text", "finish"
    )
