"""Commit delays and the late-arriving rows that a watermark-based incremental load misses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from transfermart.functions.clock import day_of, seconds_between
from transfermart.schemas import TRANSFER_KEY
from transfermart.sources.tables import read_source

LOOKBACK_HOURS = (0, 1, 6, 12, 24, 48, 96, 168)


def find_events_missed_by_nightly_load(transfers: DataFrame) -> DataFrame:
    """Return events for which no copy is newer than the watermark of its nightly load."""
    event_time = col("block_timestamp")
    watermark = col("mark")
    by_event = _with_nightly_watermark(transfers).groupBy(*TRANSFER_KEY)
    flagged = by_event.agg(
        F.min("inserted_at").alias("inserted_at"),
        min_by(event_time, "inserted_at").alias("block_timestamp"),
        min_by(watermark, "inserted_at").alias("mark"),
        _is_missed(timedelta(0)).alias("missed"),
    )
    cause = (
        when(event_time.isNull(), "no_timestamp")
        .when(event_time == watermark, "at_mark")
        .otherwise("late")
    )
    return flagged.filter("missed").drop("missed").withColumn("cause", cause)


def count_misses_by_lookback(
    transfers: DataFrame, hours: Sequence[int] = LOOKBACK_HOURS
) -> DataFrame:
    """Count the events a nightly load misses per chain, for each lookback window in `hours`."""
    flag_columns = {lookback: f"missed_{lookback}" for lookback in hours}
    by_event = _with_nightly_watermark(transfers).groupBy(*TRANSFER_KEY)
    flagged = by_event.agg(
        *(
            _is_missed(timedelta(hours=lookback)).alias(name)
            for lookback, name in flag_columns.items()
        )
    )
    lookback_stats = (
        struct(
            lit(lookback).alias("lookback_hours"),
            count("*").alias("event_count"),
            count_if(name).alias("missed_count"),
            avg(col(name).cast("double")).alias("missed_share"),
        )
        for lookback, name in flag_columns.items()
    )
    chain_stats = flagged.groupBy("blockchain").agg(
        array(*lookback_stats).alias("outcomes")
    )
    return chain_stats.select("blockchain", inline("outcomes"))


def compute_commit_delays(df: DataFrame, time_column: str) -> DataFrame:
    """Summarise the delay between `time_column` and commit time, per chain and commit day.

    Rows with no commit time are grouped under a null ``load_day``, so the counts sum to the
    table's row count.
    """
    delay = col("inserted_at") - col(time_column)
    by_day = df.groupBy("blockchain", day_of("inserted_at").alias("load_day"))
    return by_day.agg(
        count("*").alias("row_count"),
        count_if(delay > lit(timedelta(hours=1))).alias("over_an_hour"),
        count_if(delay > lit(timedelta(days=1))).alias("over_a_day"),
        F.max(seconds_between(time_column, "inserted_at")).alias("max_delay_seconds"),
        F.max(time_column).alias("newest"),
    )


def _with_nightly_watermark(transfers: DataFrame) -> DataFrame:
    """Add the watermark column ``mark``: the latest block timestamp across all earlier load days."""
    df = transfers.withColumn("load_day", day_of("inserted_at"))
    daily_max = df.groupBy("load_day").agg(F.max("block_timestamp").alias("newest"))
    # One row per calendar day keeps both the unpartitioned window and the broadcast small.
    earlier_days = Window.orderBy("load_day").rowsBetween(Window.unboundedPreceding, -1)
    watermarks = daily_max.select(
        "load_day", F.max("newest").over(earlier_days).alias("mark")
    )
    return df.join(broadcast(watermarks), "load_day")


def _is_missed(lookback: timedelta) -> Column:
    """Return an aggregate expression that is true if the load skips every copy of the event."""
    event_time = col("block_timestamp")
    watermark = col("mark")
    return bool_and(
        watermark.isNotNull()
        & (event_time.isNull() | (event_time <= watermark - lit(lookback)))
    )


def incremental_missed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers that a nightly load with no lookback would never ingest."""
    return find_events_missed_by_nightly_load(
        read_source(spark, data_dir, "token_transfers")
    )


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfers a nightly load would miss for each candidate lookback window."""
    return count_misses_by_lookback(read_source(spark, data_dir, "token_transfers"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily row counts and commit delays for the transfer and price tables."""
    transfers, prices = (
        compute_commit_delays(read_source(spark, data_dir, name), time_column).select(
            lit(name).alias("table_name"), "*"
        )
        for name, time_column in (
            ("token_transfers", "block_timestamp"),
            ("token_prices", "timestamp"),
        )
    )
    return transfers.unionByName(prices)
