"""Exact token balances and supply, computed from the archive's fungible transfers.

The archive lacks the earliest history, so opening balances are unknown and balances can be negative.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    isnotnull,
    lead,
    least,
    lit,
    min_by,
    when,
)

from transfermart.functions.logs import LOG_CHAIN, ZERO_ADDRESS
from transfermart.functions.money import usd_total, usd_value
from transfermart.models.events import lower_addresses
from transfermart.models.ledger import (
    ledger_entries,
    net_balances,
    positions,
    read_fungible_transfers,
)
from transfermart.models.prices import quote, token_decimals
from transfermart.operators.joins import lookup
from transfermart.operators.pick import top_n_per_key
from transfermart.schemas import TOKEN_KEY
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch

TOP_HOLDERS = 10


def compute_daily_balances(transfers: DataFrame) -> DataFrame:
    """Compute the closing balance per token and holder for each day with a transfer."""
    daily = ledger_entries(transfers).groupBy("token_address", "holder", "day")
    daily = daily.agg(F.sum(col("received") - col("sent")).alias("net_change"))
    window = Window.partitionBy("token_address", "holder").orderBy("day")
    return daily.select(
        "*",
        F.sum("net_change").over(window).alias("closing_balance"),
        lead("day").over(window).alias("next_day"),
    )


def compute_holder_concentration(transfers: DataFrame) -> DataFrame:
    """Compute each token's holder count, largest holder, top-ten share and Herfindahl index."""
    holdings = Scratch(transfers.sparkSession).pin(positions(transfers))
    balance = col("balance").cast("double")
    totals = holdings.groupBy("token_address").agg(
        count("*").alias("holder_count"),
        F.sum("balance").alias("total_held"),
        F.sum(balance * balance).alias("squares"),
    )
    top_holders = top_n_per_key(
        holdings, ["token_address"], [desc("balance"), "holder"], TOP_HOLDERS
    )
    top_holder_stats = top_holders.groupBy("token_address").agg(
        min_by("holder", "rank").alias("top_holder"), F.sum("balance").alias("top_held")
    )
    total = col("total_held").cast("double")
    return totals.join(top_holder_stats, "token_address").select(
        "token_address",
        "holder_count",
        "total_held",
        "top_holder",
        (col("top_held").cast("double") / total).alias("top_ten_share"),
        least(col("squares") / (total * total), lit(1.0)).alias("herfindahl"),
    )


def compute_daily_supply(transfers: DataFrame) -> DataFrame:
    """Compute mints, burns and the cumulative supply change per token and day."""
    is_mint, is_burn = (col(party) == ZERO_ADDRESS for party in ("sender", "receiver"))
    daily = (
        transfers.filter(is_mint | is_burn)
        .groupBy("token_address", "day")
        .agg(
            count_if(is_mint).alias("mint_count"),
            count_if(is_burn).alias("burn_count"),
            F.sum(when(is_mint, col("amount")).otherwise(0)).alias("minted"),
            F.sum(when(is_burn, col("amount")).otherwise(0)).alias("burned"),
        )
    )
    window = Window.partitionBy("token_address").orderBy("day")
    return daily.withColumn(
        "supply_change", F.sum(col("minted") - col("burned")).over(window)
    )


def value_portfolios(
    transfers: DataFrame, prices: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Value each holder's positions in USD at the latest known token prices."""
    is_log_chain = col("blockchain") == LOG_CHAIN
    quotes = lower_addresses(prices.filter(is_log_chain & isnotnull("usd_price")))
    latest_prices = quotes.groupBy(*TOKEN_KEY).agg(
        F.max(quote())["usd_price"].alias("usd_price")
    )
    tokens = latest_prices.join(
        token_decimals(lower_addresses(metadata.filter(is_log_chain))), list(TOKEN_KEY)
    )
    position_usd = usd_value(col("balance").cast("double"))
    return (
        lookup(positions(transfers), tokens, ["token_address"])
        .groupBy("holder")
        .agg(
            count("*").alias("position_count"),
            count(position_usd).alias("valued_count"),
            usd_total(position_usd).alias("total_usd"),
        )
    )


def token_net_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exact net balance per token and holder in the archive."""
    return net_balances(read_fungible_transfers(spark, data_dir))


def daily_balance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day balances per token and holder for days with a transfer."""
    return compute_daily_balances(read_fungible_transfers(spark, data_dir))


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ownership concentration for each token."""
    return compute_holder_concentration(read_fungible_transfers(spark, data_dir))


def mint_burn_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily mints, burns and the cumulative supply change per token."""
    return compute_daily_supply(read_fungible_transfers(spark, data_dir))


def portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the USD value of each holder's positive balances at the latest known prices."""
    return value_portfolios(
        read_fungible_transfers(spark, data_dir),
        read_source(spark, data_dir, "token_prices"),
        read_source(spark, data_dir, "asset_metadata"),
    )
