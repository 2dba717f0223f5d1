"""Transfer pattern detection: swaps, round trips and outlier amounts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.models.events import (
    ADDRESSES,
    PARTIES,
    is_peer_transfer,
    lower_addresses,
    explode_parties,
    read_events,
)
from transfermart.operators.joins import lookup, semi_join
from transfermart.operators.median import lower_medians
from transfermart.operators.timeline import Timeline, least
from transfermart.schemas import TOKEN_KEY, TRANSFER_KEY
from transfermart.storage.scratch import Scratch

ROUND_TRIP_WINDOW = timedelta(hours=1)
OUTLIER_FACTOR = 100
MIN_TOKEN_EVENTS = 20

_TRANSACTION_KEY = ("blockchain", "transaction_hash")


def find_swaps(events: DataFrame) -> DataFrame:
    """Find transactions whose first sender sends exactly one token and receives exactly one other.

    Legs are aggregated for every party first, so the trader can be selected without a join.
    """
    legs = lower_addresses(events.dropna(subset=PARTIES).filter(col("raw_amount") > 0))
    is_sender = col("sends")

    def get_single_token(condition: Column) -> Column:
        token = when(condition, col("token_address"))
        return when(F.min(token) == F.max(token), F.min(token))

    party_totals = (
        explode_parties(legs)
        .groupBy(*_TRANSACTION_KEY, col("address").alias("trader"))
        .agg(
            F.min(when(is_sender, col("event_index"))).alias("first_sent"),
            count_if(is_sender).alias("legs_sent"),
            get_single_token(is_sender).alias("sold_token"),
            F.sum(when(is_sender, col("raw_amount"))).alias("sold_raw"),
            get_single_token(~is_sender).alias("bought_token"),
            F.sum(when(~is_sender, col("raw_amount"))).alias("bought_raw"),
        )
    )
    trade = struct("trader", "sold_token", "sold_raw", "bought_token", "bought_raw")
    trades = (
        party_totals.filter(isnotnull("first_sent"))
        .groupBy(*_TRANSACTION_KEY)
        .agg(
            min_by(trade, "first_sent").alias("trade"),
            F.sum("legs_sent").alias("leg_count"),
        )
    )
    return trades.select(*_TRANSACTION_KEY, "trade.*", "leg_count").filter(
        (col("trader") != ZERO_ADDRESS) & (col("sold_token") != col("bought_token"))
    )


def find_round_trip_transfers(
    events: DataFrame, max_delay: timedelta = ROUND_TRIP_WINDOW
) -> DataFrame:
    """Find events whose exact amount is returned within `max_delay` in a different transaction.

    A route is keyed by token, amount, sender and receiver. When a route and its reverse are scanned
    in descending time order, the earliest return is a running minimum. This needs only a sort and
    avoids a quadratic self-join when two addresses exchange the same amount many times.
    """
    scratch = Scratch(events.sparkSession)
    transfers = lower_addresses(events).filter(
        isnotnull("block_timestamp")
        & (col("raw_amount") > 0)
        & (col("from_address") != col("to_address"))
        & is_peer_transfer()
    )
    route_key = [*TOKEN_KEY, "raw_amount", *PARTIES]
    reverse_key = [*TOKEN_KEY, "raw_amount", *reversed(PARTIES)]
    # Few routes have transfers in both directions. Comparing hashes is enough to prefilter them.
    hashed = scratch.pin(transfers.withColumn("lane", xxhash64(*route_key)))
    reverse_hashes = hashed.select(xxhash64(*reverse_key).alias("lane"))
    candidates = semi_join(hashed, reverse_hashes, ["lane"])

    def build_leg(parties: tuple[str, ...], is_return: bool) -> Column:
        endpoints = (
            col(party).alias(endpoint) for party, endpoint in zip(parties, PARTIES)
        )
        return struct(*endpoints, lit(is_return).alias("is_return"))

    directions = inline(
        array(build_leg(PARTIES, False), build_leg(PARTIES[::-1], True))
    )
    order_columns = ["block_timestamp", "transaction_hash", "event_index"]
    legs = scratch.pin(
        candidates.select(*TOKEN_KEY, "raw_amount", *order_columns, directions)
    )
    # Sort returns last on timestamp ties, since a return must be strictly later.
    descending_order = [
        desc(order_columns[0]),
        "is_return",
        *map(desc, order_columns[1:]),
    ]

    def is_other_transaction(column_name: str) -> Column:
        return col(column_name)["transaction_hash"] != col("transaction_hash")

    # `next` may be in the event's own transaction. In that case, `next_other` is the first
    # subsequent return in a different transaction.
    is_return = col("is_return")
    with_next_return = (
        Timeline.of(legs, route_key, descending_order, scratch)
        .with_preceding(next=least(when(is_return, struct(*order_columns))))
        .with_preceding(
            next_other=least(
                when(is_return & is_other_transaction("next"), col("next"))
            )
        )
        .to_frame()
    )
    return_event = when(is_other_transaction("next"), col("next")).otherwise(
        col("next_other")
    )
    is_within_window = return_event["block_timestamp"] <= col("block_timestamp") + lit(
        max_delay
    )
    return with_next_return.filter(~is_return & is_within_window).select(
        *TRANSFER_KEY,
        "block_timestamp",
        return_event["transaction_hash"].alias("return_hash"),
        return_event["event_index"].alias("return_index"),
        return_event["block_timestamp"].alias("returned_at"),
    )


def find_outlier_transfers(
    events: DataFrame,
    factor: float = OUTLIER_FACTOR,
    min_events: int = MIN_TOKEN_EVENTS,
) -> DataFrame:
    """Find events that exceed `factor` times the exact median of their token's positive amounts."""
    scratch = Scratch(events.sparkSession)
    positive_events = events.filter(col("raw_amount") > 0)
    positive_events = scratch.pin(
        positive_events.select(*TRANSFER_KEY, "token_address", "raw_amount")
    )
    medians = lower_medians(
        positive_events, TOKEN_KEY, "raw_amount", scratch, min_events
    )
    amount = col("raw_amount")
    median = col("median")
    return (
        lookup(positive_events, medians, TOKEN_KEY, "inner")
        .filter(amount > factor * median)
        .select(
            *positive_events.columns,
            median.alias("median_raw"),
            (amount / median).alias("ratio"),
        )
    )


def swap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions in which an address sends one token and receives another."""
    return find_swaps(read_events(spark, data_dir, *ADDRESSES, "raw_amount"))


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose exact amount is returned within an hour, which may inflate volume."""
    return find_round_trip_transfers(
        read_events(spark, data_dir, *ADDRESSES, "raw_amount")
    )


def unusual_transfer_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers that exceed 100 times their token's median amount."""
    return find_outlier_transfers(
        read_events(spark, data_dir, "token_address", "raw_amount")
    )
