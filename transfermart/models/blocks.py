"""Join transfers to the block headers of the canonical chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from transfermart.operators.joins import lookup
from transfermart.schemas import TRANSFER_KEY


def deduplicate_headers(headers: DataFrame) -> DataFrame:
    """Return one header per chain and block height, assuming any duplicates are exact."""
    return headers.select(
        "blockchain", "block_number", "block_hash", "block_timestamp"
    ).distinct()


def with_header(df: DataFrame, headers: DataFrame) -> DataFrame:
    """Add ``header_hash`` and ``header_timestamp`` of the block at each row's height, if known."""
    blocks = deduplicate_headers(headers).select(
        "blockchain",
        col("block_number").alias("height"),
        col("block_hash").alias("header_hash"),
        col("block_timestamp").alias("header_timestamp"),
    )
    # The listener stores heights as doubles. Fractional values must not match any block.
    int_height = col("block_number").try_cast("bigint")
    keyed_df = df.withColumn(
        "height", when(int_height == col("block_number"), int_height)
    )
    return lookup(
        keyed_df, blocks, ["blockchain", "height"], scatter_by=TRANSFER_KEY
    ).drop("height")


def is_orphaned() -> Column:
    """Return whether a `with_header` row's block hash differs from the known canonical hash."""
    return (col("block_hash") != col("header_hash")).eqNullSafe(True)
