"""Forecast hourly transaction counts per chain.

The model is a harmonic regression with a daily period. The harmonics are orthogonal over whole
days, so each least-squares coefficient reduces to a sum and all chains are fitted in one
aggregation. Harmonics that are indistinguishable from the chain's noise are then shrunk to zero,
which preserves daily seasonality and filters out one-off outages and spikes.
"""

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    sin,
    try_divide,
    when,
)

from transfermart.functions.clock import hours, timestamp_literal
from transfermart.models.events import read_events
from transfermart.models.valuation import with_hour
from transfermart.operators.days import DayRange
from transfermart.storage.scratch import Scratch

TRAINING_DAYS = DayRange(date(2025, 3, 1), date(2025, 3, 12))
HORIZON_DAYS = 2

_HOURS_PER_DAY = 24
_MAX_HARMONIC = _HOURS_PER_DAY // 2

# A harmonic is dropped unless its power exceeds this multiple of the expected noise power.
_NOISE_MARGIN = 2.0


def hourly_transactions(events: DataFrame) -> DataFrame:
    """Count distinct ``transactions`` per chain and hour, omitting hours with no events."""
    by_hour = with_hour(events).groupBy("blockchain", "hour")
    return by_hour.agg(count_distinct("transaction_hash").alias("transactions"))


def fit_daily_seasonality(counts: DataFrame, num_days: int) -> DataFrame:
    """Fit ``cosine`` and ``sine`` coefficients per chain and ``harmonic``, with shrinkage.

    `counts` must span `num_days` whole days. Missing hours are treated as zero transactions.
    """
    count = col("transactions").cast("double")
    hour_of_day_stats = counts.groupBy(
        "blockchain", F.hour("hour").alias("hour_of_day")
    ).agg(
        F.sum(count).alias("total"),
        (F.sum(count * count) - F.pow(F.sum(count), 2) / num_days).alias("scatter"),
    )
    harmonic = col("harmonic")
    num_hours = num_days * _HOURS_PER_DAY
    scale = when(harmonic.isin(0, _MAX_HARMONIC), 1).otherwise(2)
    angle = _angle(col("hour_of_day"))
    coefficients = (
        hour_of_day_stats.withColumn(
            "harmonic", explode(sequence(lit(0), lit(_MAX_HARMONIC)))
        )
        .groupBy("blockchain", "harmonic")
        .agg(
            (scale * F.sum(col("total") * cos(angle)) / num_hours).alias("cosine"),
            (scale * F.sum(col("total") * sin(angle)) / num_hours).alias("sine"),
            (F.sum("scatter") / max(num_hours - _HOURS_PER_DAY, 1)).alias("variance"),
        )
    )
    noise_threshold = _NOISE_MARGIN * scale * scale * col("variance") / num_hours
    power = F.pow("cosine", 2) + F.pow("sine", 2)
    shrinkage_factor = greatest(1 - try_divide(noise_threshold, power), lit(0))
    weight = when(harmonic == 0, 1.0).otherwise(shrinkage_factor)
    return coefficients.select(
        "blockchain",
        "harmonic",
        *((weight * col(name)).alias(name) for name in ("cosine", "sine"))
    )


def predict(model: DataFrame, start_date: date, num_days: int) -> DataFrame:
    """Return the hourly ``forecast`` per chain for `num_days` days starting at `start_date`."""
    hours_ahead = explode(sequence(lit(0), lit(num_days * _HOURS_PER_DAY - 1)))
    angle = _angle(col("ahead"))
    fourier_term = col("cosine") * cos(angle) + col("sine") * sin(angle)
    return (
        model.withColumn("ahead", hours_ahead)
        .groupBy(
            "blockchain",
            (timestamp_literal(start_date) + hours(col("ahead"))).alias("hour"),
        )
        .agg(greatest(F.sum(fourier_term), lit(0.0)).alias("forecast"))
    )


def backtest(
    events: DataFrame,
    train_range: DayRange = TRAINING_DAYS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast the days after `train_range`, alongside actuals and an hour-of-day mean baseline."""
    num_days = (train_range.last - train_range.first).days + 1
    full_range = DayRange(
        train_range.first, train_range.last + timedelta(days=horizon_days)
    )
    counts = hourly_transactions(full_range.filter(events, "block_timestamp"))
    counts = Scratch(events.sparkSession).pin(counts)
    train_counts = train_range.filter(counts, "hour")
    model = fit_daily_seasonality(train_counts, num_days)
    forecasts = predict(model, train_range.last + timedelta(days=1), horizon_days)
    baseline = train_counts.groupBy(
        "blockchain", F.hour("hour").alias("hour_of_day")
    ).agg((F.sum("transactions") / num_days).alias("baseline"))
    actuals = counts.withColumnRenamed("transactions", "actual_count")
    comparison = (
        forecasts.withColumn("hour_of_day", F.hour("hour"))
        .join(baseline, ["blockchain", "hour_of_day"], "left")
        .join(actuals, ["blockchain", "hour"], "left")
    )
    return comparison.select(
        "blockchain", "hour", "actual_count", "baseline", "forecast"
    ).fillna(0)


def _angle(hour: Column) -> Column:
    return 2 * math.pi * col("harmonic") * hour / _HOURS_PER_DAY


def hourly_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast two days of hourly transactions per chain from the preceding twelve days."""
    return backtest(read_events(spark, data_dir))
