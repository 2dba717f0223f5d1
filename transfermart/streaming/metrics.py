"""Windowed streaming metrics with exact distinct counts.

Distinct counts are not additive across batches. Each job therefore pre-aggregates a batch's new
events, appends them to a table sorted by time, and reads back only the hours the batch affects.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
)
from pyspark.sql.streaming import StreamingQuery

from transfermart.functions.clock import floor_to_minutes
from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.functions.money import usd_total
from transfermart.models.events import PARTIES
from transfermart.models.valuation import VALUATION_INPUTS, value_at_hour, with_hour
from transfermart.operators.days import DayRange, collect_distinct_hours
from transfermart.operators.joins import semi_join
from transfermart.plans.dashboard import CHAIN_HOUR, HOURLY_ROLLUP
from transfermart.sources.replay import DEFAULT_WAVES
from transfermart.sources.tables import Reader, source_reader
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse
from transfermart.streaming.arrivals import select_first_arrivals, with_copy_counts
from transfermart.streaming.runner import MicroBatch, replay, start_stream

FAN_OUT_RECEIVERS = 5
SLIDE_MINUTES = 15
SLIDES_PER_WINDOW = 4

_SENDER_WINDOW_KEY = ("blockchain", "sender", "window_start")

HOURLY_METRICS = TableSpec("live_hourly_metrics", HOURLY_ROLLUP.columns, key=CHAIN_HOUR)

HOURLY_TRANSACTIONS = TableSpec(
    "hourly_transactions",
    "blockchain string, hour timestamp_ntz, transaction_hash string, events bigint, usd double",
    time_column="hour",
)

FAN_OUT_ALERTS = TableSpec(
    "fan_out_alerts",
    """
    blockchain string,
    sender string,
    window_start timestamp_ntz,
    receiver_count bigint,
    event_count bigint
    """,
    key=_SENDER_WINDOW_KEY,
    time_column="window_start",
)

PAYMENTS = TableSpec(
    "payments_by_slot",
    """
    blockchain string,
    sender string,
    receiver string,
    slot timestamp_ntz,
    events bigint,
    batch bigint
    """,
    time_column="slot",
)


def start_hourly_metrics(
    transfers: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    prices: Reader,
    metadata: Reader,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the event count, distinct transaction count and USD volume per chain and hour."""
    transactions_table = warehouse.table(HOURLY_TRANSACTIONS)
    metrics_table = warehouse.table(HOURLY_METRICS)

    def process_batch(batch: MicroBatch) -> None:
        events = batch.scratch.pin(
            select_first_arrivals(batch.rows).filter(isnotnull("block_timestamp"))
        )
        hours = collect_distinct_hours(events, "block_timestamp")
        quotes = DayRange.covering({hour.date() for hour in hours}).filter(
            prices(), "timestamp"
        )
        valued_events = value_at_hour(with_hour(events), quotes, metadata())
        transaction_totals = valued_events.groupBy(*CHAIN_HOUR, "transaction_hash").agg(
            count("*").alias("events"), F.sum("amount_usd").alias("usd")
        )
        transactions_table.append(transaction_totals, batch.progress)
        affected_rows = semi_join(
            transactions_table.read_hours(hours), with_hour(events), CHAIN_HOUR
        )
        updated_metrics = affected_rows.groupBy(*CHAIN_HOUR).agg(
            F.sum("events").alias("event_count"),
            count_distinct("transaction_hash").alias("transaction_count"),
            usd_total("usd").alias("total_usd"),
        )
        metrics_table.upsert(updated_metrics, progress=batch.progress)

    stream = with_copy_counts(transfers, VALUATION_INPUTS)
    return start_stream(stream, process_batch, progress_dir, interval)


def start_fan_out_alerts(
    transfers: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    interval: str | None = None,
    min_receivers: int = FAN_OUT_RECEIVERS,
) -> StreamingQuery:
    """Upsert an alert per sender and one-hour sliding window with at least `min_receivers` distinct receivers."""
    payments_table = warehouse.table(PAYMENTS)
    alerts_table = warehouse.table(FAN_OUT_ALERTS)
    max_slot_offset = lit(timedelta(minutes=SLIDE_MINUTES * (SLIDES_PER_WINDOW - 1)))

    def process_batch(batch: MicroBatch) -> None:
        new_payments = batch.scratch.pin(
            _count_payments_by_slot(select_first_arrivals(batch.rows))
        )
        batch_id = lit(batch.progress.position).cast("bigint")
        payments_table.append(
            new_payments.withColumn("batch", batch_id), batch.progress
        )
        hours = collect_distinct_hours(
            new_payments,
            col("slot") - max_slot_offset,
            "slot",
            col("slot") + max_slot_offset,
        )
        windowed = _expand_to_windows(
            semi_join(
                payments_table.read_hours(hours), new_payments, ["blockchain", "sender"]
            )
        )
        # Few windows have enough events to qualify, so count distinct receivers only for those.
        is_candidate = bool_or(col("batch") == batch_id) & (
            F.sum("events") >= min_receivers
        )
        window_flags = windowed.groupBy(*_SENDER_WINDOW_KEY).agg(
            is_candidate.alias("is_candidate")
        )
        candidates = semi_join(
            windowed,
            batch.scratch.pin(window_flags.filter("is_candidate")),
            _SENDER_WINDOW_KEY,
        )
        window_counts = candidates.groupBy(*_SENDER_WINDOW_KEY).agg(
            count_distinct("receiver").alias("receiver_count"),
            F.sum("events").alias("event_count"),
        )
        alerts = window_counts.filter(col("receiver_count") >= min_receivers)
        alerts_table.upsert(
            alerts, days={hour.date() for hour in hours}, progress=batch.progress
        )

    stream = with_copy_counts(transfers, PARTIES)
    return start_stream(stream, process_batch, progress_dir, interval)


def _count_payments_by_slot(events: DataFrame) -> DataFrame:
    """Count events per chain, sender, receiver and slot (one slide interval), excluding mints."""
    non_null_events = events.dropna(subset=["block_timestamp", *PARTIES])
    return (
        non_null_events.filter(lower("from_address") != ZERO_ADDRESS)
        .groupBy(
            "blockchain",
            lower("from_address").alias("sender"),
            lower("to_address").alias("receiver"),
            floor_to_minutes("block_timestamp", SLIDE_MINUTES).alias("slot"),
        )
        .agg(count("*").alias("events"))
    )


def _expand_to_windows(payments: DataFrame) -> DataFrame:
    """Explode each payment into one row per sliding window that contains its slot."""
    offsets = (timedelta(minutes=SLIDE_MINUTES * i) for i in range(SLIDES_PER_WINDOW))
    window_starts = array(*(col("slot") - lit(offset) for offset in offsets))
    return payments.withColumn("window_start", explode(window_starts))


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Replay all transfers and return the hourly metrics per chain."""
    start_query = partial(
        start_hourly_metrics,
        prices=source_reader(spark, data_dir, "token_prices"),
        metadata=source_reader(spark, data_dir, "asset_metadata"),
    )
    return (
        replay(spark, data_dir, ["token_transfers"], start_query, waves)
        .table(HOURLY_METRICS)
        .read()
    )


def stream_fan_out_alerts(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Replay all transfers and return alerts for senders who paid many receivers within an hour.

    This pattern is typical of airdrops and spam.
    """
    warehouse = replay(
        spark, data_dir, ["token_transfers"], start_fan_out_alerts, waves
    )
    return warehouse.table(FAN_OUT_ALERTS).read()
