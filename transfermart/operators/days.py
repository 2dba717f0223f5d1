"""Date and hour range utilities for partition pruning and time series gap filling."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sequence,
    transform,
    when,
)

from transfermart.functions.clock import (
    clock_hour,
    day_of,
    hours,
    timestamp_literal,
    midnight,
)
from transfermart.session import shuffle_partitions

# Partition column of stored tables that have a time column.
PARTITION_DAY = "partition_day"

HOUR = timedelta(hours=1)


def collect_distinct_days(
    df: DataFrame, *time_columns: Column | str
) -> set[date | None]:
    """Collect the distinct dates in `time_columns`, including None if any value is null."""
    days = df.select(explode(array(*map(day_of, time_columns)))).distinct()
    return {day for (day,) in days.collect()}


def collect_distinct_hours(df: DataFrame, *time_columns: Column | str) -> set[datetime]:
    """Collect the distinct clock hours in `time_columns`, ignoring nulls."""
    hours_df = (
        df.select(explode(array(*map(clock_hour, time_columns)))).dropna().distinct()
    )
    return {hour for (hour,) in hours_df.collect()}


def within_hours(time_column: str, selected_hours: set[datetime]) -> Column:
    """Build a filter for `selected_hours` as range predicates that push down to Parquet."""
    hour_ranges: list[list[datetime]] = []
    for hour in sorted(selected_hours):
        if not hour_ranges or hour - hour_ranges[-1][1] > HOUR:
            hour_ranges.append([hour, hour])
        hour_ranges[-1][1] = hour
    predicates = (
        f"{time_column} >= TIMESTAMP_NTZ '{first}' AND {time_column} < TIMESTAMP_NTZ '{last}' + INTERVAL 1 HOUR"
        for first, last in hour_ranges
    )
    return expr(" OR ".join(predicates) or "false")


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range with optional bounds. Nulls are excluded if either bound is set."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def covering(cls, days: set[date | None]) -> Self:
        """Return the smallest range covering the non-null `days`; empty if there are none."""
        non_null_days = days - {None}
        return cls(
            min(non_null_days, default=date.max), max(non_null_days, default=date.min)
        )

    @classmethod
    def spanning(cls, df: DataFrame, *time_columns: Column | str) -> Self:
        """Return the range from the earliest to the latest date in `time_columns`."""
        return cls.covering(collect_distinct_days(df, *time_columns))

    def __contains__(self, day: date | None) -> bool:
        if day is None:
            return self.first is None and self.last is None
        return (self.first or date.min) <= day <= (self.last or date.max)

    def filter(self, df: DataFrame, time_column: str) -> DataFrame:
        """Return the rows whose `time_column` is in range, pruning partitions where possible."""
        conditions = []
        if self.first:
            conditions.append(col(time_column) >= timestamp_literal(self.first))
        if self.last:
            conditions.append(
                col(time_column) < timestamp_literal(self.last) + lit(timedelta(days=1))
            )
        if conditions and PARTITION_DAY in df.columns:
            first, last = (
                timestamp_literal(day)
                for day in (self.first or date.min, self.last or date.max)
            )
            conditions.append(col(PARTITION_DAY).between(day_of(first), day_of(last)))
        for condition in conditions:
            df = df.filter(condition)
        return df


ALL_DAYS = DayRange()


def explode_hours(
    intervals: DataFrame, start: str, end: str, name: str = "hour"
) -> DataFrame:
    """Explode each row into one row per clock hour from `start` to `end`, inclusive.

    The hour of `end` must not precede the hour of `start`.
    """
    # An outlier timestamp may be centuries away. Exploding by day first keeps the arrays small, and
    # repartitioning the days prevents a single task from generating all the hours of one row.
    days = intervals.withColumn(name, explode(sequence(day_of(start), day_of(end))))
    days = days.repartition(shuffle_partitions(intervals.sparkSession), *days.columns)
    first_hour = when(col(name) == day_of(start), F.hour(start)).otherwise(0)
    last_hour = when(col(name) == day_of(end), F.hour(end)).otherwise(23)
    day_hours = transform(
        sequence(first_hour, last_hour), lambda h: midnight(name) + hours(h)
    )
    return days.withColumn(name, explode(day_hours))


def fill_missing_hours(metrics: DataFrame) -> DataFrame:
    """Return one row of metrics per ``hour``, zero-filling gaps between the first and last hour.

    `metrics` is evaluated once. Rows with a null hour are dropped.
    """
    metric_columns = [name for name in metrics.columns if name != "hour"]
    # One row per clock hour keeps the unpartitioned window small.
    next_hour = lead("hour").over(Window.orderBy("hour"))
    intervals = metrics.filter(isnotnull("hour")).select(
        col("hour").alias("first"),
        coalesce(next_hour - HOUR, "hour").alias("last"),
        *metric_columns,
    )
    zero_filled = (
        when(col("hour") == col("first"), col(c)).otherwise(0).alias(c)
        for c in metric_columns
    )
    return explode_hours(intervals, "first", "last").select("hour", *zero_filled)
