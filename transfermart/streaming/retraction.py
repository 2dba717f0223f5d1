"""Maintain a live transfer table that handles log retractions after a chain reorganisation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, grouping, struct
from pyspark.sql.streaming import StreamingQuery

from transfermart.operators.days import DayRange
from transfermart.operators.joins import semi_join
from transfermart.operators.pick import keep_first
from transfermart.sources.log_messages import (
    accepted_transfers,
    is_removed_log,
    judge_messages,
)
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse
from transfermart.streaming.runner import MicroBatch, replay, start_stream

_EVENT_KEY = ("transaction_hash", "event_index")

# A log is an occurrence of an event in a specific block.
_LOG_KEY = (*_EVENT_KEY, "block_hash")
_ARRIVAL_ORDER = ("inserted_at", "message_id")
_PAYLOAD_COLUMNS = ("token_address", "raw_amount", "block_timestamp")

_LIVE_COLUMNS = """
    transaction_hash string,
    event_index bigint,
    block_hash string,
    token_address string,
    raw_amount double,
    block_timestamp timestamp_ntz
"""

LIVE_TRANSFERS = TableSpec(
    "live_transfers", _LIVE_COLUMNS, _EVENT_KEY, time_column="block_timestamp"
)

LOG_STATE = TableSpec(
    "log_sightings",
    f"{_LIVE_COLUMNS}, inserted_at timestamp_ntz, message_id bigint, withdrawn boolean",
    time_column="block_timestamp",
)


def start_log_retraction(
    messages: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain one row per event that has at least one log that has not been retracted.

    The streaming state holds each log's earliest message and retraction flag, so a retraction
    applies whether it arrives before or after its log. Changed logs are appended to a state table,
    from which the batch's events are recomputed. The streaming state also tracks each event's
    earliest message, so earlier day partitions of both tables are skipped.
    """
    state_table = warehouse.table(LOG_STATE)
    live_table = warehouse.table(LIVE_TRANSFERS)
    transfers = accepted_transfers(
        judge_messages(messages), is_removed_log().alias("withdrawn")
    )
    logs_and_events = transfers.groupingSets([_LOG_KEY, _EVENT_KEY], *_LOG_KEY).agg(
        *_log_state_aggregates(), (grouping("block_hash") == 0).alias("is_log")
    )

    def process_batch(batch: MicroBatch) -> None:
        updates = batch.scratch.pin(
            batch.rows.select(*_LOG_KEY, "earliest.*", "withdrawn", "is_log")
        )
        state_table.append(updates.filter("is_log").drop("is_log"), batch.progress)
        event_keys = updates.filter("NOT is_log").select(*_EVENT_KEY)
        scan_range = DayRange(first=DayRange.spanning(updates, "block_timestamp").first)
        logs = (
            semi_join(state_table.read(scan_range), event_keys, _EVENT_KEY)
            .groupBy(*_LOG_KEY)
            .agg(*_log_state_aggregates())
        )
        active_logs = logs.filter("NOT withdrawn").select(*_LOG_KEY, "earliest.*")
        current_transfers = keep_first(active_logs, _EVENT_KEY, _ARRIVAL_ORDER).select(
            *_LOG_KEY, *_PAYLOAD_COLUMNS
        )
        live_table.replace_matching(
            event_keys, current_transfers, days=scan_range, progress=batch.progress
        )

    return start_stream(logs_and_events, process_batch, progress_dir, interval)


def _log_state_aggregates() -> list[Column]:
    """Return aggregates for the earliest message and for whether any message is a retraction."""
    earliest_message = F.min(struct(*_ARRIVAL_ORDER, *_PAYLOAD_COLUMNS))
    return [earliest_message.alias("earliest"), bool_or("withdrawn").alias("withdrawn")]


def stream_log_retraction(
    spark: SparkSession, data_dir: str, waves: int | None = None
) -> DataFrame:
    """Replay all log messages and return the live transfer table, excluding retracted logs."""
    warehouse = replay(spark, data_dir, ["log_messages"], start_log_retraction, waves)
    return warehouse.table(LIVE_TRANSFERS).read()
