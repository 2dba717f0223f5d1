"""Build and update the enriched table: one row per event, with its amount and USD value."""

from collections.abc import Sequence
from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from transfermart.models.history import History
from transfermart.models.tables import ENRICHED, PRICE_VIEW, TRANSFER_VIEW
from transfermart.models.valuation import STRICT, Leniency
from transfermart.operators.checks import require_primary_key
from transfermart.operators.days import DayRange
from transfermart.schemas import ENRICHED_COLUMNS, TRANSFER_COLUMNS, TRANSFER_KEY
from transfermart.storage.scratch import Scratch
from transfermart.storage.table import SchemaMismatch, Table
from transfermart.storage.warehouse import Warehouse

# Cutoff timestamps for replaying past incremental runs; None includes all data.
RUN_CUTOFFS = (datetime(2025, 3, 6), datetime(2025, 3, 11), None)

LOOKBACK = timedelta(hours=48)
EXTRACT_DAYS = DayRange(date(2025, 3, 4), date(2025, 3, 10))

require_transfer_key = partial(require_primary_key, key=TRANSFER_KEY)


def enrich(
    history: History, leniency: Leniency = STRICT, scratch: Scratch | None = None
) -> DataFrame:
    """Return the enriched rows for `history`, clustered by time."""
    scratch = scratch or Scratch(history.transfers.sparkSession)
    columns = (*TRANSFER_COLUMNS, "inserted_at")
    return history.valued_events(*columns, leniency=leniency, scratch=scratch)


def drop_bookkeeping_columns(enriched: DataFrame) -> DataFrame:
    """Return the enriched rows without the table's bookkeeping columns."""
    return enriched.select(*ENRICHED_COLUMNS)


def high_water_mark(enriched: Table) -> datetime | None:
    """Return the maximum stored ``block_timestamp``, reading only the latest day."""
    days = enriched.days()
    if not days:
        return None
    return (
        enriched.read(DayRange(first=days[-1])).agg(F.max("block_timestamp")).first()[0]
    )


def select_incremental_input(
    enriched: Table, history: History, lookback: timedelta = timedelta(0)
) -> History:
    """Return the history after the high-water mark minus `lookback`, or all of it if there is no mark."""
    watermark = high_water_mark(enriched)
    return history if watermark is None else history.after(watermark - lookback)


def enriched_table(
    warehouse: Warehouse, leniency: Leniency | None = None, full_refresh: bool = False
) -> Table:
    """Return the enriched table with the valuation options in `leniency`, defaulting to the stored ones.

    All rows must use the same options, so changing them requires a new table or a `full_refresh`.
    """
    table = warehouse.table(ENRICHED)
    stored_options = Leniency.of(table)
    if leniency not in (None, stored_options) and table.version and not full_refresh:
        raise SchemaMismatch(
            f"{ENRICHED.name} was built with {stored_options}; refresh it in full"
        )
    return warehouse.table(
        replace(ENRICHED, options=asdict(leniency or stored_options))
    )


def build_enriched(
    warehouse: Warehouse,
    history: History,
    full_refresh: bool = False,
    lookback: timedelta = timedelta(0),
    leniency: Leniency | None = None,
) -> Table:
    """Build or incrementally update the enriched table.

    Enriches the transfers newer than the high-water mark minus `lookback`, or all transfers if there
    is no mark yet, and upserts them by key. Without a lookback, late-arriving transfers and prices
    are never picked up. `full_refresh` rebuilds the table instead, and is the only way to change its
    schema or valuation options (`leniency`).

    The primary key of the new rows is validated before commit. The upsert replaces every existing
    row with a matching key, so the constraint holds for the whole table.
    """
    table = enriched_table(warehouse, leniency, full_refresh)
    leniency = Leniency(**table.spec.options)
    batch = (
        history if full_refresh else select_incremental_input(table, history, lookback)
    )
    write = table.replace if full_refresh else table.upsert
    with Scratch(warehouse.spark) as scratch:
        write(
            enrich(batch, leniency, scratch), audit=require_transfer_key, clustered=True
        )
    return table


def replay_incremental_runs(
    warehouse: Warehouse,
    history: History,
    cutoffs: Sequence[datetime | None],
    lookback: timedelta = timedelta(0),
) -> Table:
    """Run one incremental update per cutoff, using only the history available before that cutoff."""
    for cutoff in cutoffs:
        build_enriched(warehouse, history.known_before(cutoff), lookback=lookback)
    return warehouse.table(ENRICHED)


def export_days(enriched: Table, days: DayRange, output_dir: str) -> DataFrame:
    """Export full days of transfers as Parquet to a new directory and return the exported rows.

    Rows are sorted across files by ``block_timestamp``, then by descending ``event_index``.
    """
    df = drop_bookkeeping_columns(enriched.read(days))
    df.orderBy("block_timestamp", desc("event_index")).write.parquet(output_dir)
    return enriched.spark.read.schema(df.schema).parquet(output_dir)


def enriched_transfers_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table after a full refresh."""
    history = History.read(spark, data_dir)
    history.register_views()
    return drop_bookkeeping_columns(
        build_enriched(Warehouse.fresh(spark), history, full_refresh=True).read()
    )


def enriched_transfers_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime | None, ...] = RUN_CUTOFFS,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """Return the enriched table after incremental runs, each using the history as of its cutoff."""
    warehouse = Warehouse.fresh(spark)
    history = History.read(spark, data_dir)
    return drop_bookkeeping_columns(
        replay_incremental_runs(warehouse, history, cutoffs, lookback).read()
    )


def incremental_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched table after incremental runs with a 48-hour lookback window."""
    return enriched_transfers_incremental(spark, data_dir, lookback=LOOKBACK)


def clustered_range_extract(
    spark: SparkSession, data_dir: str, days: DayRange = EXTRACT_DAYS
) -> DataFrame:
    """Export and return the transfers in a date range from the time-clustered enriched table."""
    warehouse = Warehouse.fresh(spark)
    enriched = build_enriched(warehouse, History.read(spark, data_dir))
    return export_days(
        enriched, days, warehouse.location("extracts", f"{days.first}_{days.last}")
    )


def transfer_source_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw transfers from the registered view, which omits commit metadata."""
    History.read(spark, data_dir).register_views()
    return spark.table(TRANSFER_VIEW.name)


def price_metadata_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quotes from the registered view, with each token's symbol and decimals."""
    History.read(spark, data_dir).register_views()
    return spark.table(PRICE_VIEW.name)
