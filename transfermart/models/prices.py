"""Aggregate polled quotes into one price per token and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from transfermart.functions.clock import clock_hour
from transfermart.operators.joins import lookup
from transfermart.schemas import PRICE_VIEW_COLUMNS, TOKEN_KEY

TOKEN_HOUR = (*TOKEN_KEY, "hour")


def quote() -> Column:
    """Build a sortable quote struct whose maximum is the latest revision of the latest quote."""
    return struct(col("timestamp").alias("quoted_at"), "inserted_at", "usd_price")


def hourly_prices(prices: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest quote's ``quoted_at`` and ``usd_price`` per token and clock ``hour``.

    Quotes with a null price are included; filter them out beforehand to ignore them.
    """
    by_hour = prices.withColumn("hour", clock_hour("timestamp")).groupBy(*TOKEN_HOUR)
    latest = by_hour.agg(F.max(quote()).alias("quote"), *aggregates)
    return latest.select(
        *TOKEN_HOUR, "quote.quoted_at", "quote.usd_price", *latest.columns[4:]
    )


def token_decimals(metadata: DataFrame) -> DataFrame:
    """Return ``decimals`` per token, taking the maximum on conflict to avoid overvaluation."""
    return metadata.groupBy(*TOKEN_KEY).agg(F.max("decimals").alias("decimals"))


def with_decimals(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the ``decimals`` of each row's token, or null if the token has no metadata."""
    return lookup(df, token_decimals(metadata), TOKEN_KEY)


def prices_with_metadata(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join token symbol and decimals to each quote, one row per matching metadata entry."""
    enriched = lookup(
        prices, metadata.select(*TOKEN_KEY, "symbol", "decimals"), TOKEN_KEY
    )
    return enriched.select(*PRICE_VIEW_COLUMNS)
