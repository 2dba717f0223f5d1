"""Skew-tolerant running aggregates and as-of joins.

A window partitioned by key processes each key in a single task, which is a bottleneck for hot keys.
`Timeline` range-partitions the rows of hot keys into evenly sized slices, applies the window within
each slice, and merges in the partial aggregates from the key's preceding slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lag,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from transfermart.functions import as_column
from transfermart.operators.hot_keys import has_hot_key, split_hot
from transfermart.session import shuffle_partitions
from transfermart.storage.scratch import Scratch

_SLICE = "timeline_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate over a column, with a function that merges two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column | str) -> MergeableAggregate:
    """Return a mergeable sum that ignores nulls."""
    return MergeableAggregate(
        as_column(value), F.sum, lambda a, b: coalesce(a + b, a, b)
    )


def greatest(value: Column | str) -> MergeableAggregate:
    """Return a mergeable maximum that ignores nulls."""
    return MergeableAggregate(as_column(value), F.max, F.greatest)


def least(value: Column | str) -> MergeableAggregate:
    """Return a mergeable minimum that ignores nulls."""
    return MergeableAggregate(as_column(value), F.min, F.least)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key, split into regular keys (`whole`) and hot keys (`sliced`)."""

    whole: DataFrame
    sliced: DataFrame | None
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[Column | str],
        scratch: Scratch,
    ) -> Self:
        """Build a timeline from `df`, range-partitioning its hot keys into slices.

        `df` is read several times, so materialise it first. Rows that tie on `order` land in the
        same slice, so `order` should be unique within a key.
        """
        regular_rows, hot_rows = split_hot(df, keys, scratch)
        if hot_rows is None:
            return cls(regular_rows, None, keys, order)
        partitioned = hot_rows.repartitionByRange(
            shuffle_partitions(hot_rows.sparkSession), *keys, *order
        )
        sliced = scratch.pin(partitioned.withColumn(_SLICE, spark_partition_id()))
        return cls(regular_rows, sliced, keys, order)

    def with_preceding(self, **aggregates: MergeableAggregate) -> Self:
        """Add a column per aggregate over the key's preceding rows, or null if there are none."""
        regular_rows = self._fold_within(self.whole, self.keys, aggregates)
        if self.sliced is None:
            return replace(self, whole=regular_rows)
        # Use one task per slice. Hash partitioning or partition coalescing would combine slices.
        partitioned = self.sliced.repartitionById(
            shuffle_partitions(regular_rows.sparkSession), _SLICE
        )
        windowed = self._fold_within(partitioned, [_SLICE, *self.keys], aggregates)
        # Each slice boundary splits at most one key, so this broadcasts fewer rows than there are slices.
        prefix_aggs = broadcast(self._carries(aggregates))
        same_key = struct(*self.keys) == col("carry_key")
        joined = windowed.join(
            prefix_aggs, same_key & (col(_SLICE) == col("carry_to")), "left"
        )
        sliced = joined.withColumns(
            {
                name: agg.combine(col("carry")[name], col(name))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            self, whole=regular_rows, sliced=sliced.drop(*prefix_aggs.columns)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a row-wise transformation to derive columns for later aggregates."""
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, whole=func(self.whole), sliced=sliced)

    def to_frame(self) -> DataFrame:
        """Return all rows as a single DataFrame, including the added columns."""
        if self.sliced is None:
            return self.whole
        return self.whole.unionByName(self.sliced.drop(_SLICE))

    def _fold_within(
        self,
        df: DataFrame,
        partition_by: Sequence[str],
        aggregates: dict[str, MergeableAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*self.order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumns(
            {
                name: agg.aggregate(agg.value).over(preceding)
                for name, agg in aggregates.items()
            }
        )

    def _carries(self, aggregates: dict[str, MergeableAggregate]) -> DataFrame:
        """Return the aggregates over a key's preceding slices, for each slice after its first."""
        partial_aggs = self.sliced.groupBy(_SLICE, *self.keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_columns = (
            agg.aggregate(col(name)).over(preceding).alias(name)
            for name, agg in aggregates.items()
        )
        prefix_aggs = partial_aggs.select(
            struct(*self.keys).alias("carry_key"),
            col(_SLICE).alias("carry_to"),
            struct(*prefix_columns).alias("carry"),
            lag(_SLICE).over(window).alias("carry_from"),
        )
        return prefix_aggs.filter(col("carry_from").isNotNull()).drop("carry_from")


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    at: Column,
    known_from: Column,
    value: Column,
    name: str,
    scratch: Scratch,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add column `name` to each fact: the maximum `value` in its key's history as of time `at`.

    A history row is effective from `known_from` inclusive, or always if that is null. Facts and
    history are unioned and sorted, which avoids a many-to-many join. History rows with the same key
    and timestamp go to a single task, so pre-aggregate them.

    Detecting hot keys requires materialising both sides. To avoid that, pass a `census`: a DataFrame
    that is cheap to count and has at least as many rows per key as both sides combined. If it has
    no hot keys, skew handling is skipped.
    """
    history_rows = history.select(
        *keys, known_from.alias("as_of_time"), value.alias(name)
    )
    # A unique ID lets facts with equal timestamps span slices. History has a null ID, so it sorts first.
    fact_rows = facts.withColumns(
        {"as_of_time": at, "as_of_fact": monotonically_increasing_id()}
    )
    order = ["as_of_time", "as_of_fact"]
    if census is None or has_hot_key(census, keys):
        combined = scratch.pin(fact_rows).unionByName(
            scratch.pin(history_rows), allowMissingColumns=True
        )
        timeline = Timeline.of(combined, keys, order, scratch)
    else:
        timeline = Timeline(
            fact_rows.unionByName(history_rows, allowMissingColumns=True),
            None,
            keys,
            order,
        )
    windowed = timeline.with_preceding(as_of_answer=greatest(name)).to_frame()
    as_of_value = col("as_of_answer").alias(name)
    return windowed.filter(isnotnull("as_of_fact")).select(*facts.columns, as_of_value)
