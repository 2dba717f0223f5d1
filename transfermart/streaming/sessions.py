"""Incremental sessionisation of streaming transfers by sender."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    explode,
    isnotnull,
    lit,
    lower,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from transfermart.functions.clock import floor_to_minutes
from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.operators.days import DayRange, collect_distinct_hours
from transfermart.operators.joins import lookup, semi_join
from transfermart.sources.replay import DEFAULT_WAVES
from transfermart.storage.table import Table
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse
from transfermart.streaming.arrivals import select_first_arrivals, with_copy_counts
from transfermart.streaming.runner import MicroBatch, replay, start_stream

# A sender's events within one time slot of this length always belong to the same session. Sessions
# are therefore built from slots, at most 48 per day even for the busiest sender.
GAP_MINUTES = 30
_GAP = timedelta(minutes=GAP_MINUTES)

_SENDER_KEY = ("blockchain", "sender")
_SESSION_KEY = (*_SENDER_KEY, "session_start")

SENT_EVENTS = TableSpec(
    "sent_events",
    "blockchain string, sender string, block_timestamp timestamp_ntz, transaction_hash string",
    time_column="block_timestamp",
)

SESSIONS = TableSpec(
    "sender_sessions",
    """
    blockchain string,
    sender string,
    session_start timestamp_ntz,
    session_end timestamp_ntz,
    event_count bigint,
    transaction_count bigint
    """,
    key=_SESSION_KEY,
    time_column="session_end",
)


def start_sender_sessions(
    transfers: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of sessions per sender, using a 30-minute inactivity gap.

    A late event can extend a stored session or merge two. Sessions affected by a batch are
    recomputed from the stored events and replace the sessions they supersede.
    """
    events_table = warehouse.table(SENT_EVENTS)
    sessions_table = warehouse.table(SESSIONS)

    def process_batch(batch: MicroBatch) -> None:
        events = batch.scratch.pin(
            _select_sent_events(select_first_arrivals(batch.rows))
        )
        events_table.append(events, batch.progress)
        lookback_range = DayRange.spanning(events, col("block_timestamp") - lit(_GAP))
        scan_range = DayRange(first=lookback_range.first)
        stored_sessions = semi_join(
            sessions_table.read(scan_range), events, _SENDER_KEY
        )
        spans = batch.scratch.pin(_find_affected_spans(stored_sessions, events))
        updated_sessions = _aggregate_sessions(events_table, spans)
        superseded_keys = spans.filter("is_stored").select(
            *_SENDER_KEY, col("start").alias("session_start")
        )
        sessions_table.replace_matching(
            superseded_keys, updated_sessions, days=scan_range, progress=batch.progress
        )

    stream = with_copy_counts(transfers, ["from_address"])
    return start_stream(stream, process_batch, progress_dir, interval)


def _select_sent_events(events: DataFrame) -> DataFrame:
    sent_events = events.withColumn("sender", lower("from_address"))
    sent_events = sent_events.filter(
        (col("sender") != ZERO_ADDRESS) & isnotnull("block_timestamp")
    )
    return sent_events.select(*_SENDER_KEY, "block_timestamp", "transaction_hash")


def _find_affected_spans(stored_sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the spans (stored sessions and new slots) of each session that contains a new event.

    A span runs from ``start`` to ``end``, and ``session_start`` identifies its session.
    """
    slots = events.groupBy(
        *_SENDER_KEY, floor_to_minutes("block_timestamp", GAP_MINUTES)
    ).agg(
        F.min("block_timestamp").alias("start"), F.max("block_timestamp").alias("end")
    )
    spans = slots.select(
        *_SENDER_KEY, "start", "end", lit(False).alias("is_stored")
    ).union(
        stored_sessions.select(*_SENDER_KEY, "session_start", "session_end", lit(True))
    )
    sender_window = Window.partitionBy(*_SENDER_KEY).orderBy("start", "is_stored")
    previous_max_end = F.max("end").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (col("start") <= previous_max_end + lit(_GAP)).eqNullSafe(True)
    with_boundaries = spans.withColumn("opened_at", when(~is_within_gap, col("start")))
    session_spans = with_boundaries.withColumn(
        "session_start", F.max("opened_at").over(sender_window)
    )
    is_unchanged = bool_and("is_stored").over(Window.partitionBy(*_SESSION_KEY))
    return (
        session_spans.withColumn("untouched", is_unchanged)
        .filter("NOT untouched")
        .select(*_SESSION_KEY, "start", "end", "is_stored")
    )


def _aggregate_sessions(events_table: Table, spans: DataFrame) -> DataFrame:
    """Compute metrics for the sessions in `spans`, reading only the hours they cover.

    Each of a sender's slots belongs to only one session, so events are joined by sender and slot.
    """
    first_slot, last_slot = (
        floor_to_minutes(column, GAP_MINUTES) for column in ("start", "end")
    )
    slots = spans.select(
        *_SESSION_KEY, explode(sequence(first_slot, last_slot, lit(_GAP))).alias("slot")
    )
    events = events_table.read_hours(collect_distinct_hours(slots, "slot"))
    events_with_slot = events.withColumn(
        "slot", floor_to_minutes("block_timestamp", GAP_MINUTES)
    )
    session_events = lookup(
        events_with_slot, slots.distinct(), [*_SENDER_KEY, "slot"], "inner"
    )
    return session_events.groupBy(*_SESSION_KEY).agg(
        F.max("block_timestamp").alias("session_end"),
        count("*").alias("event_count"),
        count_distinct("transaction_hash").alias("transaction_count"),
    )


def stream_sender_sessions(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Replay all transfers and return every sender's sessions, including open ones."""
    warehouse = replay(
        spark, data_dir, ["token_transfers"], start_sender_sessions, waves
    )
    return warehouse.table(SESSIONS).read()
