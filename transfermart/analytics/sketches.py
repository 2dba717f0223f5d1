"""Approximate aggregates using mergeable sketches, which shuffle small summaries instead of rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    lower,
    nullif,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from transfermart.functions.clock import clock_hour, day_of, midnight
from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.models.events import PARTIES, read_events
from transfermart.models.history import read_valued_events
from transfermart.schemas import TOKEN_KEY
from transfermart.sources.tables import read_source
from transfermart.storage.table import Table
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

# Sketches of 2^13 entries have a standard error of about 1.1%.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1/accuracy.
QUANTILE_ACCURACY = 1_000

# With this many counters, the count error is below 0.03% of the total row count.
HEAVY_HITTER_COUNTERS = 10_000
HEAVY_HITTER_SHARE = 0.0045

WEEK_DAYS = 7

ADDRESS_SKETCHES = TableSpec(
    "daily_address_sketches",
    "blockchain string, token_address string, day date, event_count bigint, addresses binary",
    key=(*TOKEN_KEY, "day"),
    time_column="day",
)


def estimate_transaction_counts(transfers: DataFrame) -> DataFrame:
    """Estimate distinct transactions per hour, per day and overall in one pass over the raw rows.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """
    timestamped = transfers.filter(isnotnull("block_timestamp"))
    hourly_sketches = timestamped.groupBy(
        clock_hour("block_timestamp").alias("hour")
    ).agg(
        count("*").alias("rows"),
        theta_sketch_agg("transaction_hash", SKETCH_BITS).alias("sketch"),
    )
    hour, day = col("hour"), midnight("hour")
    periods = create_map(lit("hour"), hour, lit("day"), day, lit("all"), lit(None))
    by_period = hourly_sketches.select(
        "*", explode(periods).alias("grain", "period")
    ).groupBy("grain", "period")
    estimate = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return by_period.agg(
        F.min(coalesce("period", day)).alias("period_start"),
        F.sum("rows").alias("row_count"),
        estimate.alias("transaction_estimate"),
    ).drop("period")


def store_address_sketches(warehouse: Warehouse, events: DataFrame) -> Table:
    """Upsert a HyperLogLog sketch of active addresses for each token and day in `events`."""
    sender_sketch, receiver_sketch = (
        hll_sketch_agg(nullif(lower(party), lit(ZERO_ADDRESS)), SKETCH_BITS)
        for party in PARTIES
    )
    timestamped = events.filter(isnotnull("block_timestamp"))
    daily_sketches = timestamped.groupBy(
        *TOKEN_KEY, day_of("block_timestamp").alias("day")
    ).agg(
        count("*").alias("event_count"),
        hll_union(sender_sketch, receiver_sketch).alias("addresses"),
    )
    table = warehouse.table(ADDRESS_SKETCHES)
    table.upsert(daily_sketches)
    return table


def estimate_active_addresses(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each token's distinct active addresses in an inclusive date range from stored sketches."""
    estimate = hll_sketch_estimate(hll_union_agg("addresses")).alias("address_estimate")
    return (
        sketches.filter(col("day").between(start_date, end_date))
        .groupBy(*TOKEN_KEY)
        .agg(estimate)
    )


def estimate_daily_and_weekly_addresses(sketches: DataFrame) -> DataFrame:
    """Estimate each token's active addresses per day and over the seven days ending on that day."""
    token_window = Window.partitionBy(*TOKEN_KEY).orderBy(unix_date("day"))
    weekly_sketch = hll_union_agg("addresses").over(
        token_window.rangeBetween(1 - WEEK_DAYS, Window.currentRow)
    )
    return sketches.select(
        *TOKEN_KEY,
        "day",
        "event_count",
        hll_sketch_estimate("addresses").alias("day_estimate"),
        hll_sketch_estimate(weekly_sketch).alias("week_estimate"),
    )


def estimate_size_quantiles(valued_events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 USD transfer size per token."""
    percentiles = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    quantiles = percentile_approx(
        "amount_usd", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        valued_events.filter(isnotnull("amount_usd"))
        .groupBy(*TOKEN_KEY)
        .agg(
            count("*").alias("priced_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def find_heavy_receivers(
    transfers: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find addresses receiving roughly `min_share` or more of a chain's rows, in bounded memory."""
    k = int(1 / min_share) + 1
    top_k = call_function(
        "approx_top_k", lower("to_address"), lit(k), lit(HEAVY_HITTER_COUNTERS)
    )
    by_chain = transfers.filter(isnotnull("to_address")).groupBy("blockchain")
    candidates = by_chain.agg(
        count("*").alias("chain_rows"), top_k.alias("top")
    ).select(
        "blockchain", "chain_rows", inline("top").alias("address", "count_estimate")
    )
    heavy_hitters = candidates.filter(
        col("count_estimate") >= min_share * col("chain_rows")
    )
    return heavy_hitters.select("blockchain", "address", "chain_rows", "count_estimate")


def approx_transaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions per hour, per day and overall."""
    return estimate_transaction_counts(read_source(spark, data_dir, "token_transfers"))


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's daily and trailing seven-day active addresses."""
    events = read_events(spark, data_dir, "token_address", *PARTIES)
    return estimate_daily_and_weekly_addresses(
        store_address_sketches(Warehouse.fresh(spark), events).read()
    )


def approx_transfer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each token's median, 90th and 99th percentile USD transfer size."""
    return estimate_size_quantiles(read_valued_events(spark, data_dir))


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses that receive roughly 0.5% or more of a chain's transfer rows."""
    return find_heavy_receivers(read_source(spark, data_dir, "token_transfers"))
