"""Compute hourly metrics for the dashboard."""

from collections.abc import Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, isnotnull

from transfermart.functions.clock import clock_hour, timestamp_literal
from transfermart.functions.money import usd_total
from transfermart.models.events import deduplicate_against_stored, transfer_events
from transfermart.models.history import SOURCE_TABLES, History
from transfermart.models.valuation import VALUATION_INPUTS, value_at_hour, with_hour
from transfermart.operators.days import (
    DayRange,
    collect_distinct_days,
    collect_distinct_hours,
    fill_missing_hours,
)
from transfermart.operators.joins import semi_join
from transfermart.plans.enrichment import RUN_CUTOFFS, build_enriched
from transfermart.plans.setup import load_metadata, load_prices, load_transfers
from transfermart.schemas import EVENTS_TO_VALUE, TOKEN_KEY, TRANSFER_KEY
from transfermart.storage.scratch import Scratch
from transfermart.storage.table import Table
from transfermart.storage.versions import Progress, TableSpec
from transfermart.storage.warehouse import Warehouse

DASHBOARD_START = date(2025, 3, 2)
DASHBOARD_END = date(2025, 3, 14)

CHAIN_HOUR = ("blockchain", "hour")

HOURLY_ROLLUP = TableSpec(
    "hourly_rollup",
    """
    blockchain string,
    hour timestamp_ntz,
    event_count bigint,
    transaction_count bigint,
    total_usd double
    """,
    key=CHAIN_HOUR,
)

# The deduplicated events currently included in the rollup.
ROLLUP_EVENTS = TableSpec(
    "hourly_rollup_events",
    f"{EVENTS_TO_VALUE}, message_id bigint",
    key=TRANSFER_KEY,
    time_column="block_timestamp",
    hashed=True,
)

_REFRESH_NAME = "hourly_rollup"


def hourly_volume(enriched: DataFrame) -> DataFrame:
    """Aggregate USD volume and distinct transactions by hour, filling gaps in the observed range."""
    metrics = enriched.groupBy(clock_hour("block_timestamp").alias("hour")).agg(
        usd_total().alias("total_usd"),
        count_distinct("transaction_hash").alias("transaction_count"),
    )
    return fill_missing_hours(metrics).withColumnRenamed("hour", "block_timestamp")


def dashboard_metrics(
    enriched: Table,
    start: date | None,
    end: date | None,
    include_full_end_day: bool = False,
) -> DataFrame:
    """Return `hourly_volume` from midnight on `start` to midnight on `end`, reading only those days.

    Both bounds are inclusive, and either may be None. Set `include_full_end_day` to include the
    rest of the end date.
    """
    df = enriched.read(DayRange(start, end))
    if end and not include_full_end_day:
        df = df.filter(col("block_timestamp") <= timestamp_literal(end))
    return hourly_volume(df)


def refresh_rollup(warehouse: Warehouse) -> Table:
    """Incrementally refresh the hourly per-chain rollup from stored transfers, prices and metadata.

    Changes are tracked by source table version, regardless of event time. An hour is recomputed only
    if it has new transfers, quotes or token decimals, or contains an event superseded by an earlier
    duplicate. The events table holds the checkpoint and is committed last, so an interrupted refresh
    is reprocessed by the next run.
    """
    events = warehouse.table(ROLLUP_EVENTS)
    rollup = warehouse.table(HOURLY_ROLLUP)
    sources = [warehouse.table(spec) for spec in SOURCE_TABLES]
    versions = [table.version for table in sources]
    checkpoint = events.position(_REFRESH_NAME) or [0, 0, 0]
    if versions == checkpoint:
        return rollup
    changes = History(*map(Table.read_since, sources, checkpoint))
    history = History.stored(warehouse)

    with Scratch(warehouse.spark) as scratch:
        new_events = transfer_events(
            changes.transfers, *VALUATION_INPUTS, "inserted_at", "message_id"
        )
        incoming = scratch.pin(new_events)
        upserts, superseded = deduplicate_against_stored(
            incoming, events.read_around(incoming), scratch
        )
        affected_keys = scratch.pin(
            _chain_hours(changes.transfers, "block_timestamp")
            .union(_chain_hours(superseded, "block_timestamp"))
            .union(_chain_hours(changes.prices, "timestamp"))
            .union(
                _chain_hours(
                    semi_join(history.prices, changes.metadata, TOKEN_KEY), "timestamp"
                )
            )
            .distinct()
        )
        hours = collect_distinct_hours(affected_keys, "hour")
        retained = events.read_hours(hours).join(superseded, list(TRANSFER_KEY), "anti")
        affected_events = with_hour(retained.unionByName(upserts)).join(
            affected_keys, list(CHAIN_HOUR), "semi"
        )
        days = DayRange.covering({hour.date() for hour in hours})
        valued_events = value_at_hour(
            affected_events, days.filter(history.prices, "timestamp"), history.metadata
        )
        rollup.replace_matching(affected_keys, aggregate_by_chain_hour(valued_events))
        events.replace_matching(
            superseded.select(*TRANSFER_KEY),
            upserts,
            days=collect_distinct_days(superseded, "block_timestamp"),
            progress=Progress(_REFRESH_NAME, versions),
        )
    return rollup


def replay_refreshes(
    warehouse: Warehouse, history: History, cutoffs: Sequence[datetime | None]
) -> Table:
    """For each cutoff, load the rows committed since the previous cutoff and refresh the rollup."""
    load_metadata(warehouse, history.metadata)
    for batch_id, (start, end) in enumerate(pairwise((None, *cutoffs)), start=1):
        batch = (history.committed_since(start) if start else history).known_before(end)
        load_transfers(warehouse, batch.transfers, batch_id)
        load_prices(warehouse, batch.prices, batch_id)
        refresh_rollup(warehouse)
    return warehouse.table(HOURLY_ROLLUP)


def aggregate_by_chain_hour(valued_events: DataFrame) -> DataFrame:
    """Aggregate event count, distinct transactions and USD volume by chain and ``hour``."""
    return valued_events.groupBy(*CHAIN_HOUR).agg(
        count("*").alias("event_count"),
        count_distinct("transaction_hash").alias("transaction_count"),
        usd_total().alias("total_usd"),
    )


def _chain_hours(df: DataFrame, time_column: str) -> DataFrame:
    return df.filter(isnotnull(time_column)).select(
        "blockchain", clock_hour(time_column).alias("hour")
    )


def hourly_dashboard(
    spark: SparkSession,
    data_dir: str,
    start: date = DASHBOARD_START,
    end: date = DASHBOARD_END,
) -> DataFrame:
    """Build the enriched table and return the hourly dashboard metrics for a date range."""
    enriched = build_enriched(Warehouse.fresh(spark), History.read(spark, data_dir))
    return dashboard_metrics(enriched, start, end)


def hourly_rollup_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime | None, ...] = RUN_CUTOFFS,
) -> DataFrame:
    """Return the hourly per-chain rollup after incremental refreshes; it matches a full recompute."""
    return replay_refreshes(
        Warehouse.fresh(spark), History.read(spark, data_dir), cutoffs
    ).read()
