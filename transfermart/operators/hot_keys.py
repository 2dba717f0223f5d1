"""Detect and isolate hot (skewed) keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from transfermart.operators.key_filter import BloomFilter
from transfermart.storage.scratch import Scratch

# Row count above which a key is considered hot.
HOT_KEY_ROWS = 50_000


def split_hot(
    df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into non-hot and hot key rows. The latter is None if no key is hot."""
    return _split(df, keys, _count_by_key_hash(df, keys), scratch)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more than `HOT_KEY_ROWS` rows."""
    return (
        not _count_by_key_hash(df, keys)
        .filter(col("key_size") > HOT_KEY_ROWS)
        .isEmpty()
    )


def filter_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Return the rows with duplicate keys, plus rare false positives from hash collisions."""
    duplicate_hashes = scratch.pin(
        _count_by_key_hash(df, keys).filter(col("key_size") > 1)
    )
    non_hot_df, hot_df = _split(df, keys, duplicate_hashes, scratch)
    candidates = non_hot_df.join(
        duplicate_hashes, xxhash64(*keys) == col("key_hash"), "semi"
    )
    return candidates if hot_df is None else candidates.unionByName(hot_df)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows with unique keys, shuffling only hashes."""
    duplicate_hashes = (
        _count_by_key_hash(df, keys).filter(col("key_size") > 1).select("key_hash")
    )
    return BloomFilter.of(duplicate_hashes, scratch).split(df, keys)


def _count_by_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows by key hash, which keeps both the shuffle and the result small."""
    return df.groupBy(xxhash64(*keys).alias("key_hash")).agg(
        count("*").alias("key_size")
    )


def _split(
    df: DataFrame, keys: Sequence[str], key_counts: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame | None]:
    # Materialising the hot keys gives Spark their size, so it can broadcast them if small enough.
    hot_hashes = scratch.pin(
        key_counts.filter(col("key_size") > HOT_KEY_ROWS).select("key_hash")
    )
    if hot_hashes.isEmpty():
        return df, None
    is_hot = xxhash64(*keys) == col("key_hash")
    return df.join(hot_hashes, is_hot, "anti"), df.join(hot_hashes, is_hot, "semi")
