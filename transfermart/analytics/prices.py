"""Price series analytics: OHLC candles, gap filling, spikes, spreads, volatility and consensus."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    isnotnull,
    lag,
    lead,
    ln,
    max_by,
    median,
    min_by,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from transfermart.functions.clock import clock_hour, day_of, hour_number
from transfermart.models.prices import TOKEN_HOUR, hourly_prices
from transfermart.operators.days import HOUR, explode_hours
from transfermart.operators.joins import lookup
from transfermart.operators.pick import keep_last
from transfermart.schemas import PRICE_KEY, TOKEN_KEY
from transfermart.sources.csv_deliveries import parse_price_lines
from transfermart.sources.tables import read_source

SPIKE_HISTORY_HOURS = 24
SPIKE_MIN_HISTORY = 3
SPIKE_FACTOR = 2.0
DISPUTE_RATIO = 1.05


def summarise_hourly_quotes(prices: DataFrame) -> DataFrame:
    """Return the valuation price, quote count and price range for each token and hour."""
    return hourly_prices(
        prices,
        count("*").alias("quote_count"),
        F.min("usd_price").alias("min_price"),
        F.max("usd_price").alias("max_price"),
    )


def compute_daily_ohlc(prices: DataFrame) -> DataFrame:
    """Compute open, high, low and close per token and day from each quote's latest revision."""
    quotes = keep_last(
        _drop_null_prices(prices), PRICE_KEY, ["inserted_at", "usd_price"]
    )
    return quotes.groupBy(*TOKEN_KEY, day_of("timestamp").alias("day")).agg(
        min_by("usd_price", "timestamp").alias("open_price"),
        F.max("usd_price").alias("high_price"),
        F.min("usd_price").alias("low_price"),
        max_by("usd_price", "timestamp").alias("close_price"),
        count("*").alias("quote_count"),
    )


def forward_fill_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill hourly prices between each token's first and last quoted hour."""
    end_hour = coalesce(lead("hour").over(_token_hour_window()) - HOUR, "hour").alias(
        "until"
    )
    intervals = hourly_prices(_drop_null_prices(prices)).select(
        *TOKEN_KEY, "usd_price", col("hour").alias("since"), end_hour
    )
    age = (hour_number("hour") - hour_number("since")).cast("bigint").alias("age_hours")
    return explode_hours(intervals, "since", "until").select(
        *TOKEN_HOUR, "usd_price", age
    )


def find_price_spikes(prices: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find hourly prices more than `factor` times above or below the preceding 24-hour median."""
    recent_prices = collect_list("usd_price").over(
        _token_hour_window().rangeBetween(-SPIKE_HISTORY_HOURS, -1)
    )
    history_count = size("recent")
    with_baseline = (
        hourly_prices(_drop_null_prices(prices))
        .withColumn("recent", recent_prices)
        .select(
            *TOKEN_HOUR,
            "usd_price",
            get(sort_array("recent"), ceil(history_count / 2).cast("int") - 1).alias(
                "baseline"
            ),
            history_count.cast("bigint").alias("history_count"),
        )
    )
    price = col("usd_price")
    baseline = col("baseline")
    is_spike = (price > baseline * factor) | (price < baseline / factor)
    return with_baseline.filter(
        (col("history_count") >= SPIKE_MIN_HISTORY) & (baseline > 0) & is_spike
    )


def compute_cross_chain_spreads(prices: DataFrame, metadata: DataFrame) -> DataFrame:
    """Find the lowest- and highest-priced chain for each asset and hour quoted on multiple chains."""
    assets = metadata.select(*TOKEN_KEY, "id").distinct()
    asset_prices = lookup(
        hourly_prices(prices.filter(col("usd_price") > 0)), assets, TOKEN_KEY, "inner"
    )
    price = col("usd_price")
    spreads = asset_prices.groupBy("id", "hour").agg(
        count_distinct("blockchain").alias("chain_count"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        min_by("blockchain", struct(price, "blockchain")).alias("cheapest_chain"),
        min_by("blockchain", struct(-price, "blockchain")).alias("dearest_chain"),
    )
    ratio = col("max_price") / col("min_price")
    return spreads.filter(col("chain_count") > 1).withColumn("price_ratio", ratio)


def volatility(prices: DataFrame) -> DataFrame:
    """Compute each token's root mean square hourly log return and lowest price-to-peak ratio."""
    price = col("usd_price")
    current_hour = hour_number("hour")
    is_consecutive = lag(current_hour).over(_token_hour_window()) == current_hour - 1
    returns = hourly_prices(prices.filter(price > 0)).select(
        *TOKEN_KEY,
        when(is_consecutive, ln(price / lag(price).over(_token_hour_window()))).alias(
            "log_return"
        ),
        (price / F.max(price).over(_token_hour_window())).alias("peak_ratio"),
    )
    return returns.groupBy(*TOKEN_KEY).agg(
        count("*").alias("hour_count"),
        count("log_return").alias("return_count"),
        sqrt(avg(col("log_return") * col("log_return"))).alias("volatility"),
        F.min("peak_ratio").alias("worst_peak_ratio"),
    )


def compute_consensus_prices(
    lines: DataFrame, dispute_ratio: float = DISPUTE_RATIO
) -> DataFrame:
    """Compute the median of providers' latest quotes per token and hour, and flag disagreements."""
    quotes = (
        parse_price_lines(lines)
        .filter("valid")
        .withColumn("hour", clock_hour("timestamp"))
    )
    quotes = quotes.select(*TOKEN_HOUR, "provider", "timestamp", "line_id", "usd_price")
    latest_quotes = keep_last(
        quotes, [*TOKEN_HOUR, "provider"], ["timestamp", "line_id"]
    )
    # An exact median buffers each group in memory, but groups here have only one quote per provider.
    consensus = latest_quotes.groupBy(*TOKEN_HOUR).agg(
        count("*").alias("provider_count"),
        median("usd_price").alias("median_price"),
        F.min("usd_price").alias("min_price"),
        F.max("usd_price").alias("max_price"),
    )
    return consensus.withColumn(
        "disputed", col("max_price") > dispute_ratio * col("min_price")
    )


def _drop_null_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(isnotnull("usd_price"))


def _token_hour_window() -> WindowSpec:
    return Window.partitionBy(*TOKEN_KEY).orderBy(hour_number("hour"))


def hourly_token_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valuation price and number of candidate quotes per token and hour."""
    return summarise_hourly_quotes(read_source(spark, data_dir, "token_prices"))


def daily_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open, high, low and close price per token and day."""
    return compute_daily_ohlc(read_source(spark, data_dir, "token_prices"))


def price_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled hourly price series per token, with the age of each price."""
    return forward_fill_prices(read_source(spark, data_dir, "token_prices"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly prices that deviate sharply from their token's trailing median."""
    return find_price_spikes(read_source(spark, data_dir, "token_prices"))


def cross_chain_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each asset's hourly price across chains."""
    return compute_cross_chain_spreads(
        read_source(spark, data_dir, "token_prices"),
        read_source(spark, data_dir, "asset_metadata"),
    )


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's realised hourly volatility and price-to-peak ratio at maximum drawdown."""
    return volatility(read_source(spark, data_dir, "token_prices"))


def provider_price_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a consensus price per token and hour from provider CSVs, flagging disagreements."""
    return compute_consensus_prices(read_source(spark, data_dir, "price_csv_lines"))
