"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``summary`` that has one row per key, using null-safe key equality.

    Adaptive query execution (AQE) only splits a skewed partition if both sides of the join read
    directly from a shuffle, which an aggregate on the same keys does not. Joining on a struct of
    the keys forces a separate shuffle of the summary, which enables the skew join optimization.
    """
    join_key = F.struct(*keys).alias("_key")
    value_columns = [name for name in summary.columns if name not in keys]
    return (
        df.select("*", join_key)
        .join(summary.select(join_key, *value_columns), "_key", how)
        .drop("_key")
    )
