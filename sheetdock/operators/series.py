"""Skew-resistant running sums and nearest non-null lookups over ordered groups of any size.

``Window.partitionBy(key)`` sends all rows of a key to one task, and one feed can hold a third of
a table. :class:`OrderedGroups` instead range-partitions the rows by key and sort order into evenly
sized slices. Windows are evaluated within a slice, then combined with a table of carry-over values
from the group's other slices. Only the first and last group of a slice can cross its boundary, so
that table has at most two rows per slice, regardless of the number of rows and groups.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sheetdock.scratch import materialize


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of ``value`` up to and including the current row, from the start of the group
    or, if ``backwards`` is set, from its end."""

    value: Column
    backwards: bool = False

    def of_slice(self, value_column: str) -> Column:
        return F.sum(value_column)

    def before(self, value_column: str, window: WindowSpec) -> Column:
        return F.sum(value_column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(
        self, value_column: str, within_slice: Column, carry_column: str
    ) -> Column:
        zero = F.lit(0)
        return (
            F.coalesce(value_column, zero)
            + F.coalesce(within_slice, zero)
            + F.coalesce(carry_column, zero)
        )


@dataclass(frozen=True)
class NearestNonNull:
    """The previous non-null ``value`` in the group, or the next one if ``backwards`` is set."""

    value: Column
    backwards: bool = False

    def of_slice(self, value_column: str) -> Column:
        agg_function = "min_by" if self.backwards else "max_by"
        return F.expr(
            f"{agg_function}({value_column}, _position) FILTER (WHERE {value_column} IS NOT NULL)"
        )

    def before(self, value_column: str, window: WindowSpec) -> Column:
        return F.last(value_column, True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def result(
        self, value_column: str, within_slice: Column, carry_column: str
    ) -> Column:
        return F.coalesce(within_slice, carry_column)


def next_non_null(value: Column) -> NearestNonNull:
    """Return a measure for the next non-null ``value`` after the current row in its group."""
    return NearestNonNull(value, backwards=True)


def row_number() -> RunningSum:
    """Return a measure for the 1-based row number within the group."""
    return RunningSum(F.lit(1))


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by key and sorted within each group. Create instances with :meth:`of`."""

    sliced: DataFrame
    keys: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Range-partition ``df`` by ``keys`` and ``order_by``. The last stage of ``df`` runs twice.

        Partition bounds are sampled, so the result is materialized to fix them for later steps.
        """
        sliced = (
            df.repartitionByRange(*keys, *order_by)
            .sortWithinPartitions(*keys, *order_by)
            .selectExpr(
                "*",
                "spark_partition_id() AS _slice",
                "monotonically_increasing_id() AS _position",
            )
        )
        return cls(materialize(sliced), tuple(keys))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice", "_position")

    def where(self, condition: Column | str) -> OrderedGroups:
        return OrderedGroups(self.sliced.where(condition), self.keys)

    def annotate(self, **measures: RunningSum | NearestNonNull) -> OrderedGroups:
        """Add one column for each measure."""
        value_columns = {name: f"_value_{name}" for name in measures}
        carry_columns = {name: f"_carry_{name}" for name in measures}
        join_key = F.struct("_slice", *self.keys).alias("_place")
        rows = self.sliced.select(
            "*",
            join_key,
            *(
                measure.value.alias(value_columns[name])
                for name, measure in measures.items()
            ),
        )

        def aggregate_preceding(
            name: str, partition_by: Sequence[str], order_by: str
        ) -> Column:
            direction = F.desc if measures[name].backwards else F.asc
            window = Window.partitionBy(*partition_by).orderBy(direction(order_by))
            return measures[name].before(value_columns[name], window)

        slice_aggregates = rows.groupBy("_slice", *self.keys).agg(
            *(
                measure.of_slice(value_columns[n]).alias(value_columns[n])
                for n, measure in measures.items()
            )
        )
        carry_overs = slice_aggregates.select(
            join_key,
            *(
                aggregate_preceding(name, self.keys, "_slice").alias(
                    carry_columns[name]
                )
                for name in measures
            ),
        ).where(
            " OR ".join(f"{column} IS NOT NULL" for column in carry_columns.values())
        )
        results = {
            name: measure.result(
                value_columns[name],
                aggregate_preceding(name, ["_slice", *self.keys], "_position"),
                carry_columns[name],
            )
            for name, measure in measures.items()
        }
        annotated = rows.join(F.broadcast(carry_overs), "_place", "left").withColumns(
            results
        )
        return OrderedGroups(
            annotated.drop("_place", *value_columns.values(), *carry_columns.values()),
            self.keys,
        )
