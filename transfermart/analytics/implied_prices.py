"""Swap-implied prices for tokens and hours that the price provider does not cover.

Swapping a token against a quoted token implies a price for the first token.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from transfermart.analytics.patterns import find_swaps
from transfermart.functions.clock import clock_hour
from transfermart.functions.money import token_amount
from transfermart.models.events import ADDRESSES, lower_addresses, transfer_events
from transfermart.models.history import History
from transfermart.models.prices import TOKEN_HOUR, hourly_prices, with_decimals
from transfermart.operators.joins import lookup
from transfermart.operators.median import medians
from transfermart.storage.scratch import Scratch

_TRANSACTION_KEY = ("blockchain", "transaction_hash")


def derive_prices_from_swaps(history: History) -> DataFrame:
    """Compute the median implied price per token and hour from swaps against quoted tokens.

    A swap is assigned to the hour of its transaction's first event. Both tokens must have decimals,
    and the other token must have a positive quote. Addresses are matched case-insensitively.
    Implied prices are never used to derive further prices.
    """
    scratch = Scratch(history.transfers.sparkSession)
    base, quote = col("own"), col("other")
    pairs = array(
        struct(col("sold").alias("own"), col("bought").alias("other")),
        struct(col("bought").alias("own"), col("sold").alias("other")),
    )
    sides = _value_swaps(history, scratch).select("blockchain", "hour", inline(pairs))
    value_usd = quote["usd_price"] * quote["quantity"]
    observations = scratch.pin(
        sides.filter(
            (quote["usd_price"] > 0) & (value_usd * base["quantity"]).isNotNull()
        ).select(
            "blockchain",
            "own.token_address",
            "hour",
            "own.usd_price",
            value_usd.alias("worth"),
            try_divide(value_usd, base["quantity"]).alias("unit_price"),
        )
    )
    totals = observations.groupBy(*TOKEN_HOUR).agg(
        count("*").alias("swap_count"),
        F.sum("worth").alias("volume_usd"),
        F.max("usd_price").alias("quoted_price"),
    )
    median_prices = medians(observations, TOKEN_HOUR, "unit_price", scratch)
    priced = totals.join(median_prices, list(TOKEN_HOUR), "left")
    implied_price = col("median").alias("implied_price")
    return priced.select(
        *TOKEN_HOUR, "swap_count", "volume_usd", implied_price, "quoted_price"
    )


def _value_swaps(history: History, scratch: Scratch) -> DataFrame:
    """Return the ``sold`` and ``bought`` token, quantity and price per swap with a non-null ``hour``."""
    events = scratch.pin(transfer_events(history.transfers, *ADDRESSES, "raw_amount"))
    tx_hours = events.groupBy(*_TRANSACTION_KEY).agg(
        clock_hour(F.min("block_timestamp")).alias("hour")
    )
    swaps = find_swaps(events).join(tx_hours.dropna(), list(_TRANSACTION_KEY))

    def build_leg(side: str) -> Column:
        token = col(f"{side}_token")
        raw_amount = col(f"{side}_raw")
        return struct(
            lit(side).alias("side"),
            token.alias("token_address"),
            raw_amount.alias("raw"),
        )

    def pivot_leg(side: str) -> Column:
        valued_leg = struct(
            "token_address", token_amount("raw").alias("quantity"), "usd_price"
        )
        return F.max(when(col("side") == side, valued_leg)).alias(side)

    legs = swaps.select(
        *_TRANSACTION_KEY, "hour", inline(array(build_leg("sold"), build_leg("bought")))
    )
    priced_legs = lookup(
        legs, hourly_prices(lower_addresses(history.prices)), TOKEN_HOUR
    )
    enriched_legs = with_decimals(priced_legs, lower_addresses(history.metadata))
    return enriched_legs.groupBy(*_TRANSACTION_KEY, "hour").agg(
        pivot_leg("sold"), pivot_leg("bought")
    )


def swap_implied_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly USD prices implied by swaps against quoted tokens, alongside provider quotes."""
    return derive_prices_from_swaps(History.read(spark, data_dir))
