"""Equi-joins that handle skewed join keys on the left side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, isnull, when, xxhash64

_KEY_HASH = "join_key_hash"


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    scatter_by: Sequence[str] = (),
) -> DataFrame:
    """Join `facts` to a `dimension` with one or a few rows per key. Null keys never match.

    Nothing is broadcast unless it is below Spark's auto-broadcast threshold. Otherwise, adaptive
    query execution splits a hot key in `facts` across tasks, but only if both sides read directly
    from the join's own shuffles, which a side just aggregated by the same keys does not. Adding a
    key hash to the join keys forces those shuffles and provides a cheap leading sort column.
    If `scatter_by` is given, facts with a null key are salted by those columns to avoid skew.
    """
    key_hash = xxhash64(*keys)
    left, right = (side.withColumn(_KEY_HASH, key_hash) for side in (facts, dimension))
    if scatter_by:
        has_null_key = array_contains(array(*map(isnull, keys)), True)
        salted_hash = when(has_null_key, xxhash64(*scatter_by)).otherwise(key_hash)
        left = facts.withColumn(_KEY_HASH, salted_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key has a match in `right`."""
    return lookup(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key has no match in `right`."""
    return lookup(left, right.select(*keys).distinct(), keys, "left_anti")
