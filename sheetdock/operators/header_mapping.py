"""Learn a mapping from header names to staging columns, using existing column lists as labels.

The model is a table of counts, so training is an aggregation and prediction is a join. Prediction
backs off through three feature levels and uses the most specific one that matches: the full name,
its character trigrams, or the target table's prior.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetdock.functions import headers
from sheetdock.functions.sql import literal
from sheetdock.operators.joins import join_summary
from sheetdock.sources.layouts import Layouts

_ENTRY_KEY = ["target_table", "entry"]
_FEATURE_KEY = ["target_table", "level", "feature"]
_VOTE_SCALE = 1_000_000


def _target_column_names(layouts: Layouts) -> Column:
    """Return the ordered column names of a feed's target, or null if it has no staging table."""
    map_entries_sql = ", ".join(
        f"{literal(target)}, array({', '.join(map(literal, layout.names))})"
        for target, layout in layouts.items()
    )
    return F.expr(
        f"CAST(map({map_entries_sql}) AS map<string, array<string>>)[target_table]"
    )


def build_labelled_entries(feeds: DataFrame, layouts: Layouts) -> DataFrame:
    """Explode complete column lists into entries, each with its staging column as ``actual``."""
    column_lists = feeds.withColumns(
        {
            "entries": headers.split_column_list(),
            "labels": _target_column_names(layouts),
        }
    )
    complete_lists = column_lists.where(
        "size(entries) = size(labels) AND NOT array_contains(entries, '*')"
    )
    entries = complete_lists.selectExpr("*", "posexplode(entries) AS (i, entry)")
    return entries.selectExpr(
        "feed_id", *_ENTRY_KEY, "i + 1 AS ordinal", "labels[i] AS actual"
    )


def _extract_features(entries: DataFrame) -> DataFrame:
    normalized_sql = (
        r"concat(' ', trim(regexp_replace(lower(entry), r'[^\p{L}\p{N}]+', ' ')), ' ')"
    )
    trigrams_sql = (
        f"array_distinct(regexp_extract_all({normalized_sql}, '(?=(...))', 1))"
    )
    features_sql = f"""concat(
        array(struct(2 AS level, lower(entry) AS feature), struct(0 AS level, '' AS feature)),
        transform({trigrams_sql}, piece -> struct(1 AS level, piece AS feature)))"""
    return entries.selectExpr("*", f"inline({features_sql})")


def train(examples: DataFrame) -> DataFrame:
    """Compute each feature's weighted ``votes``, at most one per target column.

    A trigram's weight is the squared fraction of its examples that have the label. This
    down-weights trigrams common to many columns, such as the year in ``Revenue FY24``. Weights are
    integers, so their sum does not depend on aggregation order.
    """
    entry_counts = examples.groupBy(*_ENTRY_KEY, "actual").agg(F.count("*").alias("n"))
    label_counts = (
        _extract_features(entry_counts)
        .groupBy(*_FEATURE_KEY, "actual")
        .agg(F.sum("n").alias("n"))
    )
    feature_counts = label_counts.groupBy(*_FEATURE_KEY).agg(
        F.expr("collect_list(struct(actual, n)) AS labels"), F.expr("sum(n) AS total")
    )
    weight_sql = (
        f"IF(level = 1, CAST({_VOTE_SCALE} * pow(l.n / (total + 1), 2) AS BIGINT), l.n)"
    )
    votes_sql = f"transform(labels, l -> struct(l.actual AS label, {weight_sql} AS vote)) AS votes"
    return feature_counts.selectExpr(*_FEATURE_KEY, votes_sql)


def predict(model: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``predicted`` for each ``target_table`` and ``entry``; null for an unseen target.

    ``level`` is the feature level used (2: full name, 1: trigrams, 0: prior), and ``score`` is the
    predicted label's total vote weight.
    """
    features = _extract_features(entries.select(*_ENTRY_KEY).distinct())
    scores = (
        join_summary(features, model, _FEATURE_KEY)
        .selectExpr(*_ENTRY_KEY, "level", "inline(votes)")
        .groupBy(*_ENTRY_KEY, "level", "label")
        .agg(F.sum("vote").alias("score"))
    )
    best_label = F.expr(
        "min_by(struct(label AS predicted, level, score), struct(-level, -score, label))"
    )
    predictions = (
        scores.groupBy(*_ENTRY_KEY)
        .agg(best_label.alias("best"))
        .select(*_ENTRY_KEY, "best.*")
    )
    return join_summary(entries, predictions, _ENTRY_KEY, "left")


def proposed_lists(
    model: DataFrame, sheet_headers: DataFrame, layouts: Layouts
) -> DataFrame:
    """Propose a column list for each sheet from its header ``names``.

    When several names map to one staging column, a name already in the feed's ``column_list`` takes
    priority, then the most confident prediction. Columns with no match are listed in ``unmatched``,
    in which case ``proposed_list`` is null. ``sheet_headers`` is evaluated twice.
    """
    sheet_key = ["feed_id", "file_id", "target_table"]
    entries = (
        sheet_headers.selectExpr(
            *sheet_key, "column_list", "posexplode(names) AS (col_no, entry)"
        )
        .where("entry != '*' AND NOT contains(entry, ',')")
        .withColumn(
            "is_new", F.expr("find_in_set(lower(entry), lower(column_list)) = 0")
        )
        .drop("column_list")
    )
    candidate_sql = (
        "struct(is_new, -level AS doubt, -score AS weakness, col_no, entry, predicted)"
    )
    ranked_candidates = (
        predict(model, entries)
        .where("level > 0")
        .groupBy(*sheet_key)
        .agg(F.expr(f"sort_array(collect_list({candidate_sql})) AS guesses"))
    )
    best_entries_sql = "transform(labels, label -> get(filter(guesses, g -> g.predicted = label), 0).entry)"
    proposals = (
        sheet_headers.join(ranked_candidates, sheet_key, "left")
        .withColumn("labels", _target_column_names(layouts))
        .withColumn("picks", F.expr(best_entries_sql))
        .withColumn(
            "unmatched", F.expr("filter(labels, (label, i) -> picks[i] IS NULL)")
        )
    )
    proposed_list = F.expr(
        "IF(size(unmatched) = 0, array_join(picks, ','), NULL) AS proposed_list"
    )
    return proposals.select(*sheet_headers.columns, proposed_list, "unmatched")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy per target table, plus an overall row with a null target."""
    return predictions.rollup("target_table").agg(
        F.expr("count(*) AS n_entries"),
        F.expr("count_if(predicted = actual) / count(*) AS accuracy"),
    )
