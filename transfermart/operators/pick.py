"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, row_number, struct, xxhash64


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending `order`, with nulls last.

    Partial aggregation means each task emits one candidate per key, however many duplicates it
    reads. The remaining columns break ties, so the result is deterministic. Select only the columns
    you need beforehand, as all of them are shuffled.
    """
    sort_columns = []
    for name in order:
        sort_columns += [isnull(name).alias(f"{name}_is_null"), name]
    return _keep_one_per_key(
        df, keys, F.min(struct(*sort_columns, *_payload_columns(df, keys, order)))
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row in `order`, with nulls first. See `keep_first`."""
    return _keep_one_per_key(
        df, keys, F.max(struct(*order, *_payload_columns(df, keys, order)))
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based ``rank``.

    Spark applies a row number limit (up to 1,000) within each task before the shuffle, so a key's
    final task receives at most `n` rows from each upstream task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _payload_columns(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [name for name in df.columns if name not in keys and name not in order]


def _keep_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    # The aggregation sorts by its keys. A leading hash reduces most comparisons to a single number.
    deduplicated = df.groupBy(xxhash64(*keys), *keys).agg(agg_expr.alias("best"))
    return deduplicated.select(
        *(name if name in keys else f"best.{name}" for name in df.columns)
    )
