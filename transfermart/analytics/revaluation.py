"""Alternative transfer valuations, and diagnostics for ambiguous or missing USD values."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    struct,
    when,
)

from transfermart.functions.clock import clock_hour, day_of, seconds_between
from transfermart.functions.money import usd_value
from transfermart.models.blocks import with_header
from transfermart.models.events import transfer_events
from transfermart.models.history import History
from transfermart.models.prices import (
    TOKEN_HOUR,
    hourly_prices,
    token_decimals,
    with_decimals,
)
from transfermart.models.valuation import (
    LENIENT,
    VALUATION_INPUTS,
    value_at_hour,
    with_amounts,
    with_quote_as_of,
    with_hour,
)
from transfermart.operators.joins import lookup
from transfermart.plans.deliveries import asset_metadata_history
from transfermart.schemas import (
    ENRICHED_COLUMNS,
    TOKEN_KEY,
    TRANSFER_COLUMNS,
    TRANSFER_KEY,
)
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch

MAX_QUOTE_AGE = timedelta(hours=24)


def enrich_ignoring_case(history: History) -> DataFrame:
    """Enrich transfers using lower-cased addresses, populating ``amount`` even without a price."""
    return history.valued_events(*TRANSFER_COLUMNS, leniency=LENIENT).select(
        *ENRICHED_COLUMNS
    )


def value_with_as_of_metadata(history: History, versions: DataFrame) -> DataFrame:
    """Value each event using the decimals from the latest metadata version as of the event date.

    A token has at most one version per delivery, so its versions fit in a single row and can be
    equi-joined to the events. Both amounts are null if no version applies or the hour has no quote.
    """
    token_versions = versions.groupBy(*TOKEN_KEY).agg(
        collect_list(struct("valid_from", "decimals")).alias("versions")
    )
    events = with_hour(transfer_events(history.transfers, *VALUATION_INPUTS))
    priced = lookup(
        lookup(events, hourly_prices(history.prices), TOKEN_HOUR),
        token_versions,
        TOKEN_KEY,
    )
    eligible_versions = F.filter(
        "versions", lambda version: version["valid_from"] <= day_of("block_timestamp")
    )
    valued = with_amounts(
        priced.withColumn("version", array_max(eligible_versions)).select(
            "*", "version.*"
        )
    )
    amount_columns = (
        when(isnotnull("quoted_at"), col(x)).alias(x) for x in ("amount", "amount_usd")
    )
    return valued.select(
        *TRANSFER_KEY,
        "block_timestamp",
        *VALUATION_INPUTS,
        "version.*",
        *amount_columns,
    )


def value_at_last_quote(
    history: History, max_age: timedelta = MAX_QUOTE_AGE
) -> DataFrame:
    """Value each event at the latest quote at or before it, ignoring quotes older than `max_age`."""
    quoted = with_quote_as_of(
        transfer_events(history.transfers, *VALUATION_INPUTS),
        history.prices.filter(isnotnull("usd_price")),
        history.metadata,
        TOKEN_KEY,
        time="timestamp",
        deadline=col("block_timestamp"),
        scratch=Scratch(history.transfers.sparkSession),
        census=history.transfers.select(*TOKEN_KEY).union(
            history.prices.select(*TOKEN_KEY)
        ),
    )
    is_fresh = col("block_timestamp") - col("quote.quoted_at") <= lit(max_age)
    with_fresh_quotes = quoted.withColumn("quote", when(is_fresh, col("quote")))
    return with_fresh_quotes.select(
        *TRANSFER_KEY,
        "block_timestamp",
        "quote.quoted_at",
        "quote.usd_price",
        usd_value(usd_price="quote.usd_price", decimals="quote.decimals").alias(
            "amount_usd"
        ),
    )


def value_at_block_time(history: History, headers: DataFrame) -> DataFrame:
    """Correct each event's timestamp from its block header, if available, and value it at that time."""
    events = transfer_events(history.transfers, *VALUATION_INPUTS, "block_number")
    corrected = with_header(events, headers).withColumns(
        {
            "has_header": isnotnull("header_timestamp"),
            "lag_seconds": seconds_between("header_timestamp", "block_timestamp"),
            "block_timestamp": coalesce("header_timestamp", "block_timestamp"),
        }
    )
    return value_at_hour(corrected, history.prices, history.metadata).select(
        *TRANSFER_KEY, "block_timestamp", "has_header", "lag_seconds", "amount_usd"
    )


def compute_value_ranges(history: History) -> DataFrame:
    """Compute the minimum and maximum USD value of events whose hour has multiple distinct prices."""
    quotes = history.prices.filter(isnotnull("usd_price"))
    price_stats = quotes.groupBy(*TOKEN_KEY, clock_hour("timestamp").alias("hour")).agg(
        count("*").alias("candidate_count"),
        count_distinct("usd_price").alias("price_count"),
        F.min("usd_price").alias("min_price"),
        F.max("usd_price").alias("max_price"),
    )
    ambiguous_hours = with_decimals(
        price_stats.filter("price_count > 1"), history.metadata
    )
    events = with_hour(transfer_events(history.transfers, *VALUATION_INPUTS))
    value_bounds = [usd_value(usd_price=price) for price in ("min_price", "max_price")]
    return lookup(events, ambiguous_hours, TOKEN_HOUR, "inner").select(
        *TRANSFER_KEY,
        "candidate_count",
        "price_count",
        least(*value_bounds).alias("low_usd"),
        greatest(*value_bounds).alias("high_usd"),
    )


def count_missing_value_reasons(history: History) -> DataFrame:
    """Count events with no USD value by token and first applicable cause."""
    events = with_hour(transfer_events(history.transfers, *VALUATION_INPUTS))
    event_counts = events.groupBy(
        *TOKEN_HOUR, isnull("raw_amount").alias("no_amount")
    ).count()

    token_hours = event_counts.join(
        hourly_prices(history.prices), list(TOKEN_HOUR), "full"
    )
    has_quote = bool_or(isnotnull("quoted_at"))
    case_insensitive_window = Window.partitionBy(
        "blockchain", lower("token_address"), "hour"
    )
    flagged = (
        token_hours.withColumn(
            "quoted_in_any_case", has_quote.over(case_insensitive_window)
        )
        .withColumn("ever_quoted", has_quote.over(Window.partitionBy(*TOKEN_KEY)))
        .filter(isnotnull("count"))
        .join(token_decimals(history.metadata), list(TOKEN_KEY), "left")
    )

    no_quote = isnull("quoted_at")
    cause = (
        when(isnull("hour"), "no_timestamp")
        .when(col("no_amount"), "no_amount")
        .when(no_quote & col("quoted_in_any_case"), "address_case")
        .when(~col("ever_quoted"), "never_quoted")
        .when(no_quote, "no_quote_in_hour")
        .when(isnull("usd_price"), "null_price")
        .when(isnull("decimals"), "no_metadata")
    )
    unvalued = flagged.withColumn("cause", cause).filter(isnotnull("cause"))
    return unvalued.groupBy(*TOKEN_KEY, "cause").agg(
        F.sum("count").alias("event_count")
    )


def case_insensitive_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transfers using case-insensitive address matching to reduce null amounts."""
    return enrich_ignoring_case(History.read(spark, data_dir))


def asof_price_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each transfer at its as-of price, at most 24 hours old, to avoid look-ahead bias."""
    return value_at_last_quote(History.read(spark, data_dir))


def block_time_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each transfer's arrival time with its block header timestamp and revalue it."""
    headers = read_source(spark, data_dir, "block_headers")
    return value_at_block_time(History.read(spark, data_dir), headers)


def ambiguous_price_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers whose USD value depends on which quote in the hour is used."""
    return compute_value_ranges(History.read(spark, data_dir))


def unpriced_transfer_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers with no USD value by token and cause."""
    return count_missing_value_reasons(History.read(spark, data_dir))


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value transfers using the token decimals delivered as of each transfer's date."""
    versions = asset_metadata_history(spark, data_dir)
    return value_with_as_of_metadata(History.read(spark, data_dir), versions)
