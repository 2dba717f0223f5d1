"""Hourly health metrics for live ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct, when, zeroifnull

from transfermart.functions.clock import clock_hour, timestamp_literal
from transfermart.functions.hexadecimal import hex_to_long
from transfermart.models.tables import RAW_TRANSFERS, REJECTED_MESSAGES
from transfermart.operators.days import (
    collect_distinct_days,
    collect_distinct_hours,
    fill_missing_hours,
)
from transfermart.operators.joins import lookup, anti_join
from transfermart.sources.log_messages import judge_messages
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch
from transfermart.storage.table import Table
from transfermart.storage.versions import Progress, TableSpec
from transfermart.storage.warehouse import Warehouse

# An hour gets a "rejects" alert when more than one in this many messages is rejected.
MESSAGES_PER_TOLERATED_REJECT = 20

INGEST_HEALTH = TableSpec(
    "ingest_health",
    """
    hour timestamp_ntz,
    message_count bigint,
    accepted_count bigint,
    repeat_count bigint,
    alert string
    """,
    key=("hour",),
)

LOG_KEY = ("transaction_hash", "event_index")

# The hour in which each log was first accepted. Any other message with that log key is a duplicate.
FIRST_DELIVERIES = TableSpec(
    "ingest_health_first_deliveries",
    "transaction_hash string, event_index bigint, hour timestamp_ntz",
    key=LOG_KEY,
    time_column="hour",
    hashed=True,
)

_REFRESH_NAME = "ingest_health"


class Alert(Exception):
    """A condition that needs operator attention. The cause is recorded before this is raised."""


def validation_outcomes(messages: DataFrame) -> DataFrame:
    """Return each message's arrival time and, if accepted, its transaction hash and log index."""
    is_accepted = col("reason").isNull()
    return judge_messages(messages).select(
        "received_at",
        when(is_accepted, col("log.transactionHash")).alias("transaction_hash"),
        when(is_accepted, hex_to_long("log.logIndex")).alias("event_index"),
    )


def hourly_health(outcomes: DataFrame) -> DataFrame:
    """Count total, accepted and duplicate messages per hour, and add each hour's alert status."""
    hour = clock_hour("received_at").alias("hour")
    log_counts = outcomes.groupBy(*LOG_KEY, hour).agg(
        count("*").alias("messages"), count("event_index").alias("accepted")
    )
    # Duplicates are pre-aggregated, so each log has at most one row per hour in this window.
    first_hour = F.min("hour").over(Window.partitionBy(*LOG_KEY))
    is_first_delivery = (col("accepted") > 0) & (col("hour") == first_hour)
    metrics = (
        log_counts.withColumn(
            "repeats", col("accepted") - is_first_delivery.cast("int")
        )
        .groupBy("hour")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("accepted").alias("accepted_count"),
            F.sum("repeats").alias("repeat_count"),
        )
    )
    return _with_alerts(metrics)


def record_ingest_health(warehouse: Warehouse, outcomes: DataFrame) -> Table:
    """Upsert metrics into the monitoring table for the hours covered by `outcomes`.

    A duplicate is only detected if its first delivery is also in `outcomes`.
    """
    table = warehouse.table(INGEST_HEALTH)
    table.upsert(hourly_health(outcomes))
    return table


def refresh_ingest_health(warehouse: Warehouse) -> Table:
    """Incrementally refresh the monitoring table from ingested rows, without reparsing messages.

    Recomputes only the hours with messages stored since the last refresh, and the hours whose first
    delivery of a log is superseded by an earlier one. The first deliveries table holds the
    checkpoint and is written last, so an interrupted refresh is redone by the next one.
    """
    health = warehouse.table(INGEST_HEALTH)
    first_seen = warehouse.table(FIRST_DELIVERIES)
    sources = [warehouse.table(spec) for spec in (RAW_TRANSFERS, REJECTED_MESSAGES)]
    versions = [table.version for table in sources]
    checkpoint = first_seen.position(_REFRESH_NAME) or [0, 0]
    if versions == checkpoint:
        return health
    new_outcomes = _stored_outcomes(*map(Table.read_since, sources, checkpoint))

    with Scratch(warehouse.spark) as scratch:
        changes = _find_new_first_deliveries(new_outcomes, first_seen, scratch)
        affected_hours = collect_distinct_hours(
            new_outcomes, "hour"
        ) | collect_distinct_hours(changes, "known_hour")
        upserts = changes.drop("known_hour")
        superseded = changes.filter(isnotnull("known_hour"))
        unchanged = anti_join(
            first_seen.read_hours(affected_hours), superseded, LOG_KEY
        )
        outcomes = _stored_outcomes(
            *(table.read_hours(affected_hours) for table in sources)
        )
        new_metrics = scratch.pin(
            _hourly_metrics(outcomes, unchanged.unionByName(upserts))
        )
        unaffected_metrics = (
            health.read().drop("alert").join(new_metrics, "hour", "anti")
        )
        health.replace(_with_alerts(unaffected_metrics.unionByName(new_metrics)))
        first_seen.replace_matching(
            superseded.select(*LOG_KEY),
            upserts,
            days=collect_distinct_days(superseded, "known_hour"),
            progress=Progress(_REFRESH_NAME, versions),
        )
    return health


def require_health(health: Table, since: datetime) -> None:
    """Raise an `Alert` if any hour had no accepted messages or too many rejects.

    Checks from the hour containing `since` onwards. A stopped feed produces no further hourly rows,
    so an empty result also raises.
    """
    recent_hours = health.read().filter(
        col("hour") >= clock_hour(timestamp_literal(since))
    )
    alert = when(col("alert") != "ok", struct("hour", "alert"))
    hour_count, alert_count, latest = recent_hours.agg(
        count("*"), count(alert), F.max(alert)
    ).first()
    if not hour_count:
        raise Alert(f"no message has been recorded since {since}")
    if alert_count:
        raise Alert(
            f"{alert_count} hours have an alert; the last is {latest.hour}: {latest.alert}"
        )


def _stored_outcomes(transfers: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return each stored message's arrival ``hour`` and, if it was accepted, its log key."""
    live_transfers = transfers.filter(isnotnull("message_id"))
    accepted = live_transfers.select(*LOG_KEY, clock_hour("inserted_at").alias("hour"))
    rejected = rejects.select(clock_hour("received_at").alias("hour"))
    return accepted.unionByName(rejected, allowMissingColumns=True)


def _find_new_first_deliveries(
    outcomes: DataFrame, first_seen: Table, scratch: Scratch
) -> DataFrame:
    """Return each log's earliest ``hour`` in `outcomes` if its ``known_hour`` is later or null."""
    incoming = scratch.pin(
        outcomes.dropna().groupBy(*LOG_KEY).agg(F.min("hour").alias("hour"))
    )
    existing = first_seen.read_around(incoming).withColumnRenamed("hour", "known_hour")
    joined = lookup(incoming, existing, LOG_KEY)
    return scratch.pin(joined.filter("known_hour IS NULL OR hour < known_hour"))


def _hourly_metrics(outcomes: DataFrame, first_deliveries: DataFrame) -> DataFrame:
    counts = outcomes.groupBy("hour").agg(
        count("*").alias("message_count"), count("event_index").alias("accepted_count")
    )
    joined = counts.join(first_deliveries.groupBy("hour").count(), "hour", "left")
    duplicate_count = col("accepted_count") - zeroifnull("count")
    return joined.select(*counts.columns, duplicate_count.alias("repeat_count"))


def _with_alerts(metrics: DataFrame) -> DataFrame:
    rejected_count = col("message_count") - col("accepted_count")
    alert = (
        when(col("accepted_count") == 0, "silent")
        .when(
            rejected_count * MESSAGES_PER_TOLERATED_REJECT > col("message_count"),
            "rejects",
        )
        .otherwise("ok")
    )
    return fill_missing_hours(metrics).withColumn("alert", alert)


def ingest_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the hourly monitoring table for live ingestion."""
    messages = read_source(spark, data_dir, "log_messages")
    return record_ingest_health(
        Warehouse.fresh(spark), validation_outcomes(messages)
    ).read()
