"""Repair stored transfers after late-arriving prices and chain reorganisations."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from transfermart.functions.clock import TICK, midnight
from transfermart.models.blocks import is_orphaned, with_header
from transfermart.models.events import earliest_copies, transfer_events
from transfermart.models.history import History
from transfermart.models.tables import ENRICHED, EVENTS
from transfermart.models.valuation import Leniency, value_as_of, value_at_hour
from transfermart.operators.days import ALL_DAYS, DayRange, collect_distinct_days
from transfermart.operators.joins import lookup, semi_join
from transfermart.schemas import TRANSFER_COLUMNS, TRANSFER_KEY
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch
from transfermart.storage.table import Table
from transfermart.storage.warehouse import Warehouse

_EVENT_COLUMNS = (*TRANSFER_COLUMNS, "inserted_at")
_VALUE_COLUMNS = ("usd_price", "amount", "amount_usd")


def build_as_loaded_nightly(warehouse: Warehouse, history: History) -> Table:
    """Rebuild the enriched table as nightly loads would have produced it.

    Each event is valued with the quotes available as of the end of the day it was committed.
    """
    table = warehouse.table(ENRICHED)
    end_of_day = midnight("inserted_at") + lit(timedelta(days=1) - TICK)
    with Scratch(warehouse.spark) as scratch:
        events = transfer_events(history.transfers, *_EVENT_COLUMNS, scratch=scratch)
        valued_events = value_as_of(
            events,
            history.prices,
            history.metadata,
            end_of_day,
            scratch,
            history.transfers,
        )
        table.replace(valued_events.drop("quoted_at"), clustered=True)
    return table


def repair_prices(
    enriched: Table, prices: DataFrame, metadata: DataFrame, days: DayRange = ALL_DAYS
) -> DataFrame:
    """Revalue the stored transfers in `days` with all available quotes and update changed rows.

    Returns the transfers whose price has changed, with ``old_usd`` and ``new_usd``.
    """
    stored = enriched.read(days).select(
        *_EVENT_COLUMNS, struct(*_VALUE_COLUMNS).alias("old")
    )
    quotes = days.filter(prices, "timestamp")
    has_changed = col("old") != struct(*_VALUE_COLUMNS)
    with Scratch(enriched.spark) as scratch:
        revalued = value_at_hour(
            stored, quotes, metadata, Leniency.of(enriched), scratch
        )
        changed = Scratch(enriched.spark).pin(revalued.filter(has_changed))
    if affected_days := collect_distinct_days(changed, "block_timestamp"):
        enriched.replace_matching(
            changed.select(*TRANSFER_KEY), changed.drop("old"), days=affected_days
        )
    is_repriced = col("amount").isNotNull() & ~col("usd_price").eqNullSafe(
        col("old.usd_price")
    )
    return changed.filter(is_repriced).select(
        *TRANSFER_KEY,
        col("old.amount_usd").alias("old_usd"),
        col("amount_usd").alias("new_usd"),
    )


def remove_orphans(
    events: Table,
    transfers: DataFrame,
    headers: DataFrame,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Remove stored events whose block is not on the canonical chain, and report the changes.

    If an event was redelivered from a block not known to be orphaned, the earliest such record
    replaces it. `transform` adds any other columns the table needs, such as the event's value.
    Deletions and replacements are committed atomically.
    """
    scratch = Scratch(events.spark)
    orphans = scratch.pin(
        with_header(events.read(), headers)
        .filter(is_orphaned())
        .select(
            *TRANSFER_KEY,
            col("block_hash").alias("old_block_hash"),
            col("block_timestamp").alias("old_time"),
        )
    )
    # One candidate per event and block is enough, however often the event was delivered.
    deduplicated = earliest_copies(
        transfers, [*TRANSFER_KEY, "block_number", "block_hash"]
    )
    candidates = with_header(semi_join(deduplicated, orphans, TRANSFER_KEY), headers)
    replacements = scratch.pin(
        transfer_events(candidates.filter(~is_orphaned()), *_EVENT_COLUMNS)
    )
    if days := collect_distinct_days(orphans, "old_time"):
        events.replace_matching(
            orphans.select(*TRANSFER_KEY), transform(replacements), days=days
        )
    return lookup(orphans, replacements, TRANSFER_KEY).select(
        *TRANSFER_KEY,
        when(isnull("inserted_at"), "deleted").otherwise("replaced").alias("action"),
        "old_block_hash",
        col("block_hash").alias("new_block_hash"),
        col("block_timestamp").alias("new_block_timestamp"),
    )


def late_price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the transfers mispriced by nightly loads and return their old and new USD values."""
    history = History.read(spark, data_dir)
    enriched = build_as_loaded_nightly(Warehouse.fresh(spark), history)
    return repair_prices(enriched, history.prices, history.metadata)


def orphaned_transfer_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete or replace events from orphaned blocks and return the action taken for each."""
    transfers = read_source(spark, data_dir, "token_transfers")
    events = Warehouse.fresh(spark).table(EVENTS)
    events.replace(transfer_events(transfers, *_EVENT_COLUMNS))
    return remove_orphans(
        events, transfers, read_source(spark, data_dir, "block_headers")
    )
