"""Compute exact medians of groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, percentile_approx, when

from transfermart.operators.joins import lookup
from transfermart.storage.scratch import Scratch

# A quantile sketch's relative rank error is at most 1/accuracy; the margin is three times that.
_ACCURACY = 10_000
_MARGIN = 3 / _ACCURACY


def lower_medians(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    scratch: Scratch,
    min_count: int = 1,
) -> DataFrame:
    """Return the ``median`` at rank ceil(n/2) per key with at least `min_count` non-null values."""
    ranked = _median_candidates(df, keys, column, scratch, min_count)
    return ranked.filter(_contains_rank(ceil(col("size") / 2))).select(*keys, "median")


def medians(
    df: DataFrame, keys: Sequence[str], column: str, scratch: Scratch
) -> DataFrame:
    """Return the ``median`` per key, ignoring nulls. Even counts average the two middle values."""
    middle_ranks = ceil(col("size") / 2), floor(col("size") / 2) + 1
    lower, upper = (
        F.max(when(_contains_rank(rank), col("median"))) for rank in middle_ranks
    )
    ranked = _median_candidates(df, keys, column, scratch, min_count=1)
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))


def _median_candidates(
    df: DataFrame, keys: Sequence[str], column: str, scratch: Scratch, min_count: int
) -> DataFrame:
    """Return each group's ``median`` candidates, with their ``ties`` count and ``last_rank``.

    A quantile sketch bounds each group's median. Values below the lower bound are only counted, so
    just the distinct values within the bounds (under 0.1% of a large group) are sorted. `df` is
    evaluated twice.
    """
    df = df.select(*keys, column).filter(col(column).isNotNull())
    percentiles = percentile_approx(column, [0.5 - _MARGIN, 0.5 + _MARGIN], _ACCURACY)
    group_stats = df.groupBy(*keys).agg(
        count("*").alias("size"), percentiles.alias("bracket")
    )
    # Sketches depend on merge order, so materialise the bounds to keep them stable across retries.
    bounds = scratch.pin(group_stats.filter(col("size") >= min_count))

    lower_bound = col("bracket")[0]
    upper_bound = col("bracket")[1]
    candidates = (
        lookup(df, bounds, keys, "inner")
        .filter(col(column) <= upper_bound)
        .groupBy(
            *keys, "size", when(col(column) >= lower_bound, col(column)).alias("median")
        )
        .agg(count("*").alias("ties"))
    )
    rank_window = Window.partitionBy(*keys).orderBy(col("median").asc_nulls_first())
    return candidates.withColumn("last_rank", F.sum("ties").over(rank_window))


def _contains_rank(rank: Column) -> Column:
    return rank.between(col("last_rank") - col("ties") + 1, col("last_rank"))
