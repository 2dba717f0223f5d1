"""Live feed audits: duplicates, outages, orphaned blocks and polling coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lag,
    lit,
)

from transfermart.functions.clock import clock_hour, floor_to_minutes, seconds_between
from transfermart.models.blocks import deduplicate_headers, is_orphaned, with_header
from transfermart.models.events import lower_addresses
from transfermart.operators.days import explode_hours
from transfermart.operators.hot_keys import filter_duplicate_candidates
from transfermart.operators.joins import lookup
from transfermart.schemas import TOKEN_KEY, TRANSFER_KEY
from transfermart.sources.price_responses import judge_responses
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch

OUTAGE_MINUTES = 15


def find_duplicate_keys(transfers: DataFrame) -> DataFrame:
    """Return duplicate transfer keys with their distinct delivery, block and amount counts."""
    # Most keys are unique, so run the three distinct counts only on duplicate candidates.
    candidates = filter_duplicate_candidates(
        transfers, TRANSFER_KEY, Scratch(transfers.sparkSession)
    )
    key_stats = candidates.groupBy(*TRANSFER_KEY).agg(
        count("*").alias("row_count"),
        count_distinct("inserted_at").alias("delivery_count"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
        count_distinct("block_hash").alias("block_hash_count"),
        count_distinct("raw_amount").alias("amount_count"),
    )
    return key_stats.filter(col("row_count") > 1)


def find_outages(
    transfers: DataFrame, headers: DataFrame, minutes: int = OUTAGE_MINUTES
) -> DataFrame:
    """Find gaps longer than `minutes` in each chain's feed and count the known blocks within them.

    Such a gap cannot fit in one time bucket of that length, so only each bucket's first and last
    timestamps are compared. `minutes` must divide an hour evenly.
    """
    timestamped = transfers.filter(isnotnull("block_timestamp"))
    buckets = timestamped.groupBy(
        "blockchain", floor_to_minutes("block_timestamp", minutes).alias("slot")
    ).agg(
        F.min("block_timestamp").alias("gap_end"),
        F.max("block_timestamp").alias("last"),
    )
    previous_timestamp = lag("last").over(
        Window.partitionBy("blockchain").orderBy("slot")
    )
    start, end = col("gap_start"), col("gap_end")
    gaps = buckets.withColumn("gap_start", previous_timestamp)
    is_outage = end - start > lit(timedelta(minutes=minutes))
    gaps = Scratch(transfers.sparkSession).pin(gaps.filter(is_outage))

    # Join blocks to gaps by hour. Few gaps can overlap a single hour, so the fan-out is small.
    gap_key = ["blockchain", "gap_start", "gap_end"]
    gap_hours = explode_hours(gaps.select(*gap_key), "gap_start", "gap_end")
    blocks = deduplicate_headers(headers).withColumn(
        "hour", clock_hour("block_timestamp")
    )
    block_time = col("block_timestamp")
    gap_blocks = lookup(blocks, gap_hours, ["blockchain", "hour"], "inner").filter(
        (block_time > start) & (block_time < end)
    )
    block_counts = gap_blocks.groupBy(*gap_key).agg(count("*").alias("block_count"))
    return gaps.join(block_counts, gap_key, "left").select(
        *gap_key,
        seconds_between(start, end).alias("gap_seconds"),
        coalesce("block_count", lit(0)).alias("block_count"),
    )


def find_orphaned_blocks(transfers: DataFrame, headers: DataFrame) -> DataFrame:
    """Find ingested blocks that are not on the canonical chain, with total and lost event counts.

    An event is lost unless it also appears in a block that is not known to be orphaned.
    """
    block_key = ["blockchain", "block_number", "block_hash"]
    event_blocks = transfers.select(
        *TRANSFER_KEY, "block_number", "block_hash"
    ).distinct()
    joined = Scratch(transfers.sparkSession).pin(with_header(event_blocks, headers))
    valid_keys = joined.filter(~is_orphaned()).select(
        *TRANSFER_KEY, lit(True).alias("survives")
    )
    orphaned_events = lookup(
        joined.filter(is_orphaned()), valid_keys.distinct(), TRANSFER_KEY
    )
    return orphaned_events.groupBy(
        *block_key, col("header_hash").alias("final_hash")
    ).agg(
        count("*").alias("event_count"),
        count_if(isnull("survives")).alias("lost_count"),
    )


def get_tracked_tokens(metadata: DataFrame) -> DataFrame:
    """Return the distinct tokens in `metadata` to poll prices for, with lowercase addresses."""
    return lower_addresses(metadata.select(*TOKEN_KEY)).distinct()


def compute_poll_coverage(metadata: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute price polling coverage for each tracked or requested token."""
    poll_stats = (
        lower_addresses(judge_responses(responses))
        .groupBy(*TOKEN_KEY)
        .agg(
            count("*").alias("request_count"),
            count("quoted_at").alias("usable_count"),
            count_distinct(clock_hour("quoted_at")).alias("covered_hours"),
            F.max("quoted_at").alias("last_quote_at"),
        )
    )
    tracked_tokens = get_tracked_tokens(metadata).withColumn("listed", lit(True))
    return (
        tracked_tokens.join(poll_stats, list(TOKEN_KEY), "full").fillna(False).fillna(0)
    )


def duplicate_transfer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate transfer keys and whether their rows conflict."""
    return find_duplicate_keys(read_source(spark, data_dir, "token_transfers"))


def feed_outage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chain's ingestion gaps and the number of blocks the listener missed."""
    return find_outages(
        read_source(spark, data_dir, "token_transfers"),
        read_source(spark, data_dir, "block_headers"),
    )


def dead_block_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blocks orphaned by chain reorgs and how many of their transfers were never re-included."""
    return find_orphaned_blocks(
        read_source(spark, data_dir, "token_transfers"),
        read_source(spark, data_dir, "block_headers"),
    )


def price_poll_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tokens the price poller covers, misses, or polls without metadata."""
    return compute_poll_coverage(
        read_source(spark, data_dir, "asset_metadata"),
        read_source(spark, data_dir, "price_responses"),
    )
