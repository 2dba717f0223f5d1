"""Maintenance reports for price data and token metadata."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, isnull, log10, when

from transfermart.models.events import transfer_events
from transfermart.models.history import History
from transfermart.models.prices import (
    TOKEN_HOUR,
    hourly_prices,
    token_decimals,
    with_decimals,
)
from transfermart.models.valuation import VALUATION_INPUTS, with_hour
from transfermart.operators.joins import lookup
from transfermart.operators.median import lower_medians
from transfermart.schemas import TOKEN_KEY
from transfermart.storage.scratch import Scratch

# Flag a token's decimals if it has enough valued events and is off by this many orders of magnitude.
SUSPECT_DECIMAL_SHIFT = 2
MIN_VALUED_EVENTS = 5


def build_price_backfill_requests(history: History) -> DataFrame:
    """Return the gaps in each token's hourly prices that contain transfer events.

    Each row is one request to a historical price provider, spanning the ``first_hour`` to the
    ``last_hour`` with events in the gap. ``event_count`` counts the events the backfill would
    value; ``unvaluable_count`` counts those it would not, due to a missing amount or decimals.
    """
    events = transfer_events(history.transfers, *VALUATION_INPUTS)
    counts = with_hour(events.filter(isnotnull("block_timestamp"))).groupBy(*TOKEN_HOUR)
    counts = counts.agg(
        count("*").alias("count"), count("raw_amount").alias("with_amount")
    )
    token_hours = counts.join(hourly_prices(history.prices), list(TOKEN_HOUR), "full")
    gap_id = count("usd_price").over(Window.partitionBy(*TOKEN_KEY).orderBy("hour"))
    is_unpriced = isnull("usd_price") & isnotnull("count")
    unpriced = token_hours.withColumn("stretch", gap_id).filter(is_unpriced)
    priceable_count = when(isnotnull("decimals"), col("with_amount")).otherwise(0)
    gaps = (
        with_decimals(unpriced, history.metadata)
        .groupBy(*TOKEN_KEY, "stretch")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            count("*").alias("hour_count"),
            F.sum(priceable_count).alias("event_count"),
            F.sum(col("count") - priceable_count).alias("unvaluable_count"),
        )
    )
    return gaps.drop("stretch")


def check_token_decimals(history: History) -> DataFrame:
    """Compare each valued token's geometric mean USD transfer with the median for its chain.

    Decimals are entered manually, and each extra decimal makes all values ten times too small.
    ``shift`` is the number of decimals to add to bring the token in line with the others.
    """
    scratch = Scratch(history.transfers.sparkSession)
    valued_events = history.valued_events().filter(col("amount_usd") > 0)
    token_stats = scratch.pin(
        valued_events.groupBy(*TOKEN_KEY).agg(
            count("*").alias("valued_count"),
            avg(log10("amount_usd")).alias("magnitude"),
        )
    )
    chain_medians = lower_medians(token_stats, ["blockchain"], "magnitude", scratch)
    stats_with_decimals = token_stats.join(
        token_decimals(history.metadata), list(TOKEN_KEY)
    )
    shift = F.round(col("magnitude") - col("median")).try_cast("int")
    suspect = (F.abs(shift) >= SUSPECT_DECIMAL_SHIFT) & (
        col("valued_count") >= MIN_VALUED_EVENTS
    )
    return lookup(stats_with_decimals, chain_medians, ["blockchain"]).select(
        *TOKEN_KEY,
        "decimals",
        "valued_count",
        F.pow(10, "magnitude").alias("typical_usd"),
        F.pow(10, "median").alias("chain_typical_usd"),
        shift.alias("shift"),
        suspect.alias("suspect"),
    )


def missing_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour ranges that need a price backfill to value all transfers."""
    return build_price_backfill_requests(History.read(spark, data_dir))


def token_decimals_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each token's manually entered decimals produce plausible USD values."""
    return check_token_decimals(History.read(spark, data_dir))
