"""Transfer volume aggregations by token, chain, day, hour and transaction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from transfermart.functions.clock import day_of, hour_number
from transfermart.functions.money import usd_total
from transfermart.models.events import PARTIES
from transfermart.models.history import read_valued_events
from transfermart.models.prices import TOKEN_HOUR
from transfermart.models.valuation import with_hour
from transfermart.operators.pick import top_n_per_key
from transfermart.schemas import TOKEN_KEY

TRAILING_HOURS = 24
LARGEST_COUNT = 10


def compute_daily_token_volume(valued_events: DataFrame) -> DataFrame:
    """Aggregate event counts, distinct transactions and USD volume by token and day."""
    return (
        _with_day(valued_events)
        .groupBy(*TOKEN_KEY, "day")
        .agg(
            F.count("*").alias("event_count"),
            F.count("amount_usd").alias("priced_count"),
            count_distinct("transaction_hash").alias("transaction_count"),
            usd_total().alias("total_usd"),
            F.max("amount_usd").alias("max_usd"),
        )
    )


def compute_volume_with_subtotals(valued_events: DataFrame) -> DataFrame:
    """Aggregate volume by chain and day, with subtotals for each and a grand total.

    Distinct counts are exact at every level. Events are pre-aggregated to the distinct transactions
    and senders per chain and day, so only those rows are expanded into the four grouping sets.
    """
    keys = posexplode(array("transaction_hash", lower("from_address"))).alias(
        "side", "name"
    )
    pre_agg = _with_day(valued_events).select("blockchain", "day", "amount_usd", keys)
    pre_agg = pre_agg.groupBy("blockchain", "day", "side", "name").agg(
        F.count("*").alias("events"), F.sum("amount_usd").alias("usd")
    )
    chain = col("blockchain")
    day = col("day")
    null = lit(None)
    grouping_sets = {
        "chain_day": (chain, day),
        "chain": (chain, null),
        "day": (null, day),
    }
    group_structs = [
        struct(
            lit(level).alias("level"), cols[0].alias("blockchain"), cols[1].alias("day")
        )
        for level, cols in {**grouping_sets, "total": (null, null)}.items()
    ]
    expanded = pre_agg.select(
        inline(array(*group_structs)), "side", "name", "events", "usd"
    )
    counts = expanded.groupBy("level", "blockchain", "day", "side").agg(
        count_distinct("name").alias("names"),
        F.sum("events").alias("events"),
        F.sum("usd").alias("usd"),
    )
    return counts.groupBy("level", "blockchain", "day").agg(
        F.max("events").alias("event_count"),
        min_by("names", "side").alias("transaction_count"),
        max_by("names", "side").alias("sender_count"),
        usd_total(when(col("side") == 0, col("usd"))).alias("total_usd"),
    )


def compute_trailing_volume(
    valued_events: DataFrame, hours: int = TRAILING_HOURS
) -> DataFrame:
    """Compute each token's hourly and trailing `hours`-hour volume for every hour with events."""
    hourly = with_hour(valued_events.filter(isnotnull("block_timestamp"))).groupBy(
        *TOKEN_HOUR
    )
    hourly = hourly.agg(usd_total().alias("hour_usd"), F.count("*").alias("events"))
    token_window = Window.partitionBy(*TOKEN_KEY).orderBy(hour_number("hour"))
    trailing_window = token_window.rangeBetween(1 - hours, Window.currentRow)
    return hourly.select(
        *TOKEN_HOUR,
        "hour_usd",
        F.sum("hour_usd").over(trailing_window).alias("trailing_usd"),
        F.sum("events").over(trailing_window).alias("trailing_events"),
    )


def find_largest_daily_transfers(
    valued_events: DataFrame, count: int = LARGEST_COUNT
) -> DataFrame:
    """Return the top `count` transfers by USD value for each chain and day."""
    detail_cols = [
        "transaction_hash",
        "event_index",
        "token_address",
        *PARTIES,
        "amount_usd",
    ]
    priced = _with_day(valued_events).filter(isnotnull("amount_usd"))
    order_by = [desc("amount_usd"), "transaction_hash", "event_index"]
    ranked = top_n_per_key(priced, ["blockchain", "day"], order_by, count)
    return ranked.select("blockchain", "day", "rank", *detail_cols)


def summarise_transactions(valued_events: DataFrame) -> DataFrame:
    """Aggregate to one row per transaction, summing all its transfers without netting."""
    return valued_events.groupBy("blockchain", "transaction_hash").agg(
        F.min("block_timestamp").alias("first_time"),
        F.count("*").alias("event_count"),
        count_if(isnull("amount_usd")).alias("unpriced_count"),
        count_distinct(lower("token_address")).alias("token_count"),
        count_distinct(lower("from_address")).alias("sender_count"),
        count_distinct(lower("to_address")).alias("receiver_count"),
        usd_total().alias("total_usd"),
    )


def _with_day(events: DataFrame) -> DataFrame:
    return events.filter(isnotnull("block_timestamp")).withColumn(
        "day", day_of("block_timestamp")
    )


def daily_token_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily transfer counts, distinct transactions and USD volume for every token."""
    return compute_daily_token_volume(read_valued_events(spark, data_dir))


def volume_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD volume, distinct transactions and senders by chain and day, with subtotals."""
    return compute_volume_with_subtotals(
        read_valued_events(spark, data_dir, "from_address")
    )


def rolling_token_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's hourly and trailing 24-hour USD volume."""
    return compute_trailing_volume(read_valued_events(spark, data_dir))


def largest_daily_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest transfers by USD value for each chain and day."""
    return find_largest_daily_transfers(read_valued_events(spark, data_dir, *PARTIES))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's USD value and its event, token, sender and receiver counts."""
    return summarise_transactions(read_valued_events(spark, data_dir, *PARTIES))
