"""Streaming jobs that enrich transfers with USD values."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from transfermart.functions.clock import timestamp_literal
from transfermart.models.events import deduplicate_against_stored
from transfermart.models.tables import ENRICHED
from transfermart.models.valuation import (
    VALUATION_INPUTS,
    Leniency,
    value_as_of,
    value_at_hour,
)
from transfermart.operators.days import DayRange, collect_distinct_days
from transfermart.plans.enrichment import enriched_table, drop_bookkeeping_columns
from transfermart.schemas import (
    EVENTS_TO_VALUE,
    TOKEN_PRICES,
    TRANSFER_COLUMNS,
    TRANSFER_KEY,
)
from transfermart.sources.replay import DEFAULT_WAVES
from transfermart.sources.tables import Reader, source_reader
from transfermart.storage.scratch import Scratch
from transfermart.storage.table import Table
from transfermart.storage.versions import Progress, TableSpec
from transfermart.storage.warehouse import Warehouse
from transfermart.streaming.arrivals import (
    select_earliest_copies,
    select_first_arrivals,
    with_copy_counts,
    with_earliest_copy_state,
)
from transfermart.streaming.runner import MicroBatch, replay, start_stream

PRICE_WAIT = timedelta(hours=2)

STREAMED_QUOTES = TableSpec("streamed_quotes", TOKEN_PRICES, time_column="timestamp")

WAITING_TRANSFERS = TableSpec(
    "transfers_awaiting_price", EVENTS_TO_VALUE, key=TRANSFER_KEY
)

RELEASED_TRANSFERS = TableSpec(
    "transfers_after_price_wait",
    """
    blockchain string,
    transaction_hash string,
    event_index bigint,
    block_timestamp timestamp_ntz,
    quoted_at timestamp_ntz,
    usd_price double,
    amount_usd double
    """,
    key=TRANSFER_KEY,
    time_column="block_timestamp",
)


def start_enriched_upsert(
    transfers: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    prices: Reader,
    metadata: Reader,
    interval: str | None = None,
    leniency: Leniency | None = None,
) -> StreamingQuery:
    """Upsert one row per event into the enriched table, using the prices available on arrival.

    A late-arriving duplicate with an earlier timestamp replaces the stored row, so the result
    matches a full build regardless of arrival order. The streaming state tracks the days on which
    each key has duplicates, so a batch of new keys reads no day partitions written by this stream.
    For partitions written by other jobs, it reads the key hashes. See `enriched_table` for
    `leniency`.
    """
    table = enriched_table(warehouse, leniency)

    def process_batch(batch: MicroBatch) -> None:
        earliest_copies = batch.scratch.pin(select_earliest_copies(batch.rows))
        events = earliest_copies.drop("copy_days")
        duplicate_days = earliest_copies.select(explode("copy_days"))
        quotes = DayRange.spanning(events, "block_timestamp").filter(
            prices(), "timestamp"
        )
        valuation_args = quotes, metadata(), Leniency.of(table)
        days_to_scan = collect_distinct_days(
            duplicate_days, "col"
        ) | table.days_of_others(batch.progress.writer)
        if not days_to_scan:
            valued_events = value_at_hour(events, *valuation_args, batch.scratch)
            table.append(valued_events, batch.progress, clustered=True)
            return
        stored_rows = table.read_around(events, days_to_scan)
        rows_to_upsert, superseded_rows = deduplicate_against_stored(
            events, stored_rows, batch.scratch
        )
        table.replace_matching(
            superseded_rows.select(*TRANSFER_KEY),
            value_at_hour(rows_to_upsert, *valuation_args),
            days=collect_distinct_days(superseded_rows, "block_timestamp"),
            progress=batch.progress,
        )

    stream = with_earliest_copy_state(transfers, TRANSFER_COLUMNS)
    return start_stream(stream, process_batch, progress_dir, interval)


def start_price_wait(
    transfers: DataFrame,
    prices: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    metadata: Reader,
    interval: str | None = None,
    wait: timedelta = PRICE_WAIT,
) -> StreamingQuery:
    """Join the transfer and price streams, buffering each event for `wait` to allow late prices.

    The latest quote commit time acts as the watermark. Once it passes the end of an event's wait,
    no more eligible quotes can arrive, so the event is appended as final. Until then, the event is
    buffered in a separate table.
    """
    quotes_table = warehouse.table(STREAMED_QUOTES)
    released_table = warehouse.table(RELEASED_TRANSFERS)
    waiting_table = warehouse.table(WAITING_TRANSFERS)
    stream = with_copy_counts(transfers, VALUATION_INPUTS).unionByName(
        prices.select(struct("*").alias("quote")), allowMissingColumns=True
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.scratch.pin(batch.rows)
        watermark = _store_quotes(
            quotes_table, batch_df.filter(isnotnull("quote")).select("quote.*"), batch
        )
        new_events = select_first_arrivals(
            batch_df.filter(isnull("quote")).drop("quote")
        )
        pending_events = batch.scratch.pin(waiting_table.read().unionByName(new_events))
        wait_expired = col("inserted_at") + lit(wait) < timestamp_literal(watermark)
        finalized = _price_events_after_wait(
            pending_events.filter(wait_expired),
            warehouse,
            metadata(),
            wait,
            batch.scratch,
        )
        released_table.append(finalized, batch.progress)
        waiting_table.replace(pending_events.filter(~wait_expired), batch.progress)

    return start_stream(stream, process_batch, progress_dir, interval)


def _store_quotes(table: Table, quotes: DataFrame, batch: MicroBatch) -> datetime:
    """Append a batch's quotes and return the watermark, the latest quote commit time seen so far.

    The watermark is saved with the batch ID in the same commit, so it survives a restart.
    """
    writer_id, batch_id = batch.progress
    _, previous_watermark = table.position(writer_id) or (
        None,
        datetime.min.isoformat(),
    )
    (max_inserted_at,) = quotes.agg(F.max("inserted_at")).first()
    watermark = max(
        datetime.fromisoformat(previous_watermark), max_inserted_at or datetime.min
    )
    table.append(quotes, Progress(writer_id, [batch_id, watermark.isoformat()]))
    return watermark


def read_price_wait_results(
    warehouse: Warehouse, metadata: DataFrame, wait: timedelta = PRICE_WAIT
) -> DataFrame:
    """Return all events from a stopped `start_price_wait` query.

    Events that are still buffered are valued provisionally with the quotes received so far.
    """
    pending_events = warehouse.table(WAITING_TRANSFERS).read()
    provisional = _price_events_after_wait(
        pending_events, warehouse, metadata, wait, Scratch(warehouse.spark)
    )
    return warehouse.table(RELEASED_TRANSFERS).read().unionByName(provisional)


def _price_events_after_wait(
    events: DataFrame,
    warehouse: Warehouse,
    metadata: DataFrame,
    wait: timedelta,
    scratch: Scratch,
) -> DataFrame:
    quotes = warehouse.table(STREAMED_QUOTES).read(
        DayRange.spanning(events, "block_timestamp")
    )
    valued_events = value_as_of(
        events, quotes, metadata, col("inserted_at") + lit(wait), scratch
    )
    return valued_events.select(
        *TRANSFER_KEY, "block_timestamp", "quoted_at", "usd_price", "amount_usd"
    )


def stream_enriched_upsert(
    spark: SparkSession, data_dir: str, waves: int | None = None
) -> DataFrame:
    """Replay all transfers through the upsert job and return the enriched table."""
    start_query = partial(
        start_enriched_upsert,
        prices=source_reader(spark, data_dir, "token_prices"),
        metadata=source_reader(spark, data_dir, "asset_metadata"),
    )
    warehouse = replay(spark, data_dir, ["token_transfers"], start_query, waves)
    return drop_bookkeeping_columns(warehouse.table(ENRICHED).read())


def stream_await_price(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Replay both streams and return each event with its hourly price as of two hours after arrival."""
    metadata = source_reader(spark, data_dir, "asset_metadata")
    start_query = partial(start_price_wait, metadata=metadata)
    warehouse = replay(
        spark, data_dir, ["token_transfers", "token_prices"], start_query, waves
    )
    return read_price_wait_results(warehouse, metadata())
