"""Address activity reports: flows, counterparties and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    first,
    isnotnull,
    lit,
    nullif,
    when,
)

from transfermart.functions.clock import day_of
from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.functions.money import usd_total
from transfermart.models.events import (
    PARTIES,
    lower_addresses,
    explode_parties,
    read_events,
)
from transfermart.models.history import read_valued_events
from transfermart.models.labels import unambiguous_address_kinds
from transfermart.operators.joins import lookup
from transfermart.operators.pick import top_n_per_key
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch

COUNTERPARTY_COUNT = 3

_ADDRESS_KEY = ("blockchain", "address")


def compute_usd_flows(valued_events: DataFrame) -> DataFrame:
    """Aggregate sent and received transfers per chain and address. Self-transfers count as both."""
    is_sender = col("sends")
    usd = col("amount_usd")
    return (
        explode_parties(valued_events)
        .groupBy(*_ADDRESS_KEY)
        .agg(
            count_if(is_sender).alias("sent_count"),
            count_if(~is_sender).alias("received_count"),
            usd_total(when(is_sender, usd)).alias("sent_usd"),
            usd_total(when(~is_sender, usd)).alias("received_usd"),
            F.min("block_timestamp").alias("first_seen"),
            F.max("block_timestamp").alias("last_seen"),
        )
    )


def compute_flows_by_address_kind(
    valued_events: DataFrame, labels: DataFrame
) -> DataFrame:
    """Aggregate event counts and USD volume by chain, day, sender kind and receiver kind.

    An address is classified as a wallet (``eoa``) or a contract (``dapp``) if its labels agree. The
    zero address is ``supply``, and any other or null address is ``unknown``.
    """
    events = lower_addresses(valued_events.filter(isnotnull("block_timestamp")))
    flows = events.groupBy(
        "blockchain", day_of("block_timestamp").alias("day"), *PARTIES
    ).agg(count("*").alias("events"), usd_total().alias("usd"))
    kinds = unambiguous_address_kinds(labels)
    for party, kind_column in zip(PARTIES, ("sender_kind", "receiver_kind")):
        keyed_flows = flows.withColumn("address", nullif(party, lit(ZERO_ADDRESS)))
        labelled = lookup(keyed_flows, kinds, ["address"], scatter_by=["day", *PARTIES])
        supply_kind = when(col(party) == ZERO_ADDRESS, "supply")
        kind = coalesce(supply_kind, "kind", lit("unknown"))
        flows = labelled.withColumn(kind_column, kind).drop("address", "kind")
    return flows.groupBy("blockchain", "day", "sender_kind", "receiver_kind").agg(
        F.sum("events").alias("event_count"), F.sum("usd").alias("total_usd")
    )


def find_top_counterparties(
    events: DataFrame, top_n: int = COUNTERPARTY_COUNT
) -> DataFrame:
    """Return each address's `top_n` counterparties, ranked by events sent plus received."""
    parties = explode_parties(events).filter(col("address") != col("counterparty"))
    pairs = Scratch(events.sparkSession).pin(
        parties.groupBy(*_ADDRESS_KEY, "counterparty").agg(
            count_if("sends").alias("sent_count"),
            count_if(~col("sends")).alias("received_count"),
        )
    )
    order = [(col("sent_count") + col("received_count")).desc(), "counterparty"]
    # Count separately to avoid skew: counting over the ranking window puts a hot key in one task.
    totals = pairs.groupBy(*_ADDRESS_KEY).agg(count("*").alias("counterparty_count"))
    return lookup(
        top_n_per_key(pairs, _ADDRESS_KEY, order, top_n), totals, _ADDRESS_KEY
    ).select(
        *_ADDRESS_KEY,
        "rank",
        "counterparty",
        "sent_count",
        "received_count",
        "counterparty_count"
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute daily address retention for cohorts defined by chain and first active day."""
    parties = explode_parties(events.filter(isnotnull("block_timestamp")))
    activity = parties.filter(col("address") != ZERO_ADDRESS)
    active_days = activity.select(
        *_ADDRESS_KEY, day_of("block_timestamp").alias("day")
    ).distinct()
    counts = (
        active_days.withColumn(
            "cohort_day", F.min("day").over(Window.partitionBy(*_ADDRESS_KEY))
        )
        .groupBy(
            "blockchain",
            "cohort_day",
            datediff("day", "cohort_day").alias("day_offset"),
        )
        .agg(count("*").alias("active_count"))
    )
    cohort_window = Window.partitionBy("blockchain", "cohort_day").orderBy("day_offset")
    cohorts = counts.withColumn(
        "cohort_size", first("active_count").over(cohort_window)
    )
    return cohorts.withColumn("retention", col("active_count") / col("cohort_size"))


def address_usd_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address's transfer counts, USD volume, and first and last activity."""
    return compute_usd_flows(read_valued_events(spark, data_dir, *PARTIES))


def address_kind_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily transfers and USD volume per chain across wallets, contracts, mints and burns."""
    labels = read_source(spark, data_dir, "address_labels")
    return compute_flows_by_address_kind(
        read_valued_events(spark, data_dir, *PARTIES), labels
    )


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each address's three most frequent counterparties and total counterparty count."""
    return find_top_counterparties(read_events(spark, data_dir, *PARTIES))


def address_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each day's new addresses that is active on each subsequent day."""
    return compute_cohort_retention(read_events(spark, data_dir, *PARTIES))
