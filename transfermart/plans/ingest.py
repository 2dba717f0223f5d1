"""Scheduled ingestion of the two raw feeds: price responses and log messages.

Each run loads only unprocessed rows. Every stored row, accepted or rejected, keeps its source id,
so rows can arrive out of order and a run that fails at any point can be safely retried.
"""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from transfermart.functions.clock import timestamp_literal
from transfermart.models.tables import (
    PRICES,
    RAW_TRANSFERS,
    REJECTED_MESSAGES,
    SKIPPED_RESPONSES,
)
from transfermart.operators.days import ALL_DAYS, DayRange
from transfermart.sources.log_messages import (
    accepted_transfers,
    judge_messages,
    rejected_messages,
)
from transfermart.sources.price_responses import (
    judge_responses,
    skipped_responses,
    usable_quotes,
)
from transfermart.sources.tables import read_source
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

# Cutoff time for each run of `hourly_price_ingest`; None loads all remaining rows.
PRICE_RUN_ENDS = (datetime(2025, 3, 18), None)


class LoadResult(NamedTuple):
    """The accepted and rejected rows written by one run."""

    accepted: DataFrame
    rejected: DataFrame


class _Target(NamedTuple):
    """A target table, its arrival time column, and the transform that produces its rows."""

    spec: TableSpec
    arrival: str
    derive: Callable[[DataFrame], DataFrame]


class _Feed(NamedTuple):
    """A feed's id and arrival time columns, validator, and (accepted, rejected) targets."""

    id: str
    arrival: str
    judge: Callable[[DataFrame], DataFrame]
    targets: tuple[_Target, _Target]


_RESPONSES = _Feed(
    "response_id",
    "requested_at",
    judge_responses,
    (
        _Target(PRICES, "inserted_at", usable_quotes),
        _Target(SKIPPED_RESPONSES, "requested_at", skipped_responses),
    ),
)

_MESSAGES = _Feed(
    "message_id",
    "received_at",
    judge_messages,
    (
        _Target(RAW_TRANSFERS, "block_timestamp", accepted_transfers),
        _Target(REJECTED_MESSAGES, "received_at", rejected_messages),
    ),
)


def ingest_prices(
    warehouse: Warehouse, responses: DataFrame, until: datetime | None = None
) -> LoadResult:
    """Append a quote per new valid response requested before `until`; quarantine invalid ones."""
    return _load(warehouse, _RESPONSES, responses, until)


def ingest_messages(
    warehouse: Warehouse, messages: DataFrame, until: datetime | None = None
) -> LoadResult:
    """Append a transfer per new valid message received before `until`; quarantine invalid ones."""
    return _load(warehouse, _MESSAGES, messages, until)


def _load(
    warehouse: Warehouse, feed: _Feed, df: DataFrame, until: datetime | None
) -> LoadResult:
    """Parse and validate the unprocessed rows once, then append to both targets."""
    if until:
        df = df.filter(col(feed.arrival) < timestamp_literal(until))
    parsed = feed.judge(_filter_unprocessed(warehouse, feed, df)).persist()
    try:
        # Write rejects first, so a missing rejects table means nothing has been processed yet.
        written = [
            warehouse.table(t.spec).append(t.derive(parsed))
            for t in reversed(feed.targets)
        ]
    finally:
        parsed.unpersist()
    return LoadResult(*reversed(written))


def _filter_unprocessed(warehouse: Warehouse, feed: _Feed, df: DataFrame) -> DataFrame:
    """Return the rows whose id is in neither target table.

    A first pass over only ids and timestamps finds the earliest day with unprocessed rows, which
    avoids shuffling the payloads of earlier days.
    """
    if not warehouse.table(feed.targets[-1].spec).version:
        return df

    def get_unprocessed_rows(days: DayRange) -> DataFrame:
        accepted, rejected = (
            days.filter(warehouse.table(target.spec).read(), target.arrival).select(
                feed.id
            )
            for target in feed.targets
        )
        return days.filter(df, feed.arrival).join(
            accepted.union(rejected), feed.id, "anti"
        )

    arrival_days = DayRange.spanning(get_unprocessed_rows(ALL_DAYS), feed.arrival)
    return get_unprocessed_rows(DayRange(first=arrival_days.first))


def hourly_price_ingest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime | None, ...] = PRICE_RUN_ENDS,
) -> DataFrame:
    """Ingest the price responses in one run per cutoff and return the price table."""
    warehouse = Warehouse.fresh(spark)
    responses = read_source(spark, data_dir, "price_responses")
    for until in cutoffs:
        ingest_prices(warehouse, responses, until)
    return warehouse.table(PRICES).read().drop("response_id")


def price_response_skips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the responses with no usable price, each with its skip reason."""
    parsed = judge_responses(read_source(spark, data_dir, "price_responses"))
    return (
        Warehouse.fresh(spark)
        .table(SKIPPED_RESPONSES)
        .append(skipped_responses(parsed))
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rejected messages, each with its raw text and rejection reason."""
    parsed = judge_messages(read_source(spark, data_dir, "log_messages"))
    return (
        Warehouse.fresh(spark)
        .table(REJECTED_MESSAGES)
        .append(rejected_messages(parsed))
    )
