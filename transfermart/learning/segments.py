"""Cluster addresses by transfer behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    lit,
    log1p,
    lower,
)

from transfermart.functions.clock import day_of
from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.models.events import ADDRESSES, explode_parties, read_events
from transfermart.storage.scratch import Scratch

SEGMENT_COUNT = 6

_FEATURE_COLUMNS = ("sent_count", "received_count", "token_count", "active_days")


def compute_activity_counts(events: DataFrame) -> DataFrame:
    """Count sent and received events, distinct tokens and active days per address across chains."""
    legs = explode_parties(events).filter(col("address") != ZERO_ADDRESS)
    return legs.groupBy("address").agg(
        count_if("sends").alias("sent_count"),
        count_if(~col("sends")).alias("received_count"),
        count_distinct(lower("token_address")).alias("token_count"),
        count_distinct(day_of("block_timestamp")).alias("active_days"),
    )


def segment_addresses(
    events: DataFrame, num_segments: int = SEGMENT_COUNT, seed: int = 7
) -> DataFrame:
    """Return each address's activity counts and ``segment``, using k-means on log-scaled counts.

    Many addresses have identical counts, so the model is fitted on the distinct feature vectors,
    each weighted by its number of addresses.
    """
    scratch = Scratch(events.sparkSession)
    activity = scratch.pin(compute_activity_counts(events))
    if activity.isEmpty():
        return activity.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*map(log1p, _FEATURE_COLUMNS))).alias(
        "point"
    )
    weighted_points = (
        activity.groupBy(*_FEATURE_COLUMNS)
        .count()
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    kmeans = KMeans(
        k=num_segments,
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        # The default solver fails when there are fewer distinct points than segments.
        solver="row",
        seed=seed,
    )
    model = kmeans.fit(scratch.pin(weighted_points).select(feature_vector, "count"))
    return model.transform(activity.select("*", feature_vector)).drop("point")


def address_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every address to one of six segments based on its transfer behaviour."""
    return segment_addresses(read_events(spark, data_dir, *ADDRESSES))
