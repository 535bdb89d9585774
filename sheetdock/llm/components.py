"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetdock.llm.steps import Steps
from sheetdock.operators.joins import join_summary


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node points to at most one root and no root has an outgoing edge."""
    endpoints = edges.select("node", F.lit(1).alias("out"), F.lit(0).alias("into"))
    endpoints = endpoints.union(edges.select("root", F.lit(0), F.lit(1)))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("out") + F.max("into")).alias("n")
    )
    return role_counts.where("n > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    joined = join_summary(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    relinked = (
        join_summary(edges, min_neighbours, ["node"])
        .where("root != least")
        .select("root", "least")
    )
    return min_neighbours.toDF("node", "root").union(relinked).distinct()


def connected_components(steps: Steps, pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Roots themselves have no row. The number of iterations is logarithmic in the component size,
    and each step is an aggregation and a join, so no component has to fit in a single task.
    """
    src, dst = pairs.columns
    edges = pairs.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = steps.store(edges.where("node != root").distinct())
    while not _is_star_forest(edges):
        edges = steps.store(_small_star(_large_star(edges)))
    return edges
