"""Streaming deduplication of redelivered transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct
from pyspark.sql.streaming import StreamingQuery

from transfermart.schemas import TOKEN_TRANSFERS, TRANSFER_KEY
from transfermart.sources.replay import DEFAULT_WAVES
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse
from transfermart.streaming.arrivals import select_first_arrivals, with_copy_counts
from transfermart.streaming.runner import MicroBatch, replay, start_stream

MAX_DELAY = timedelta(hours=24)

UNIQUE_TRANSFERS = TableSpec(
    "unique_transfers", TOKEN_TRANSFERS, TRANSFER_KEY, "block_timestamp"
)
LATE_TRANSFERS = TableSpec("late_transfers", TOKEN_TRANSFERS, time_column="inserted_at")


def start_transfer_dedup(
    transfers: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    interval: str | None = None,
    max_delay: timedelta = MAX_DELAY,
) -> StreamingQuery:
    """Start a stream that keeps each event's first arrival, however far apart its duplicates are.

    Rows with a null timestamp, or committed more than `max_delay` after their event time, go to
    the late transfers table and are excluded from deduplication.
    """
    unique_table = warehouse.table(UNIQUE_TRANSFERS)
    late_table = warehouse.table(LATE_TRANSFERS)
    delay = col("inserted_at") - col("block_timestamp")
    is_on_time = (delay <= lit(max_delay)).eqNullSafe(True)
    counted_df = with_copy_counts(transfers.filter(is_on_time), transfers.columns)
    late_df = transfers.filter(~is_on_time).select(struct("*").alias("late"))
    stream_df = counted_df.unionByName(late_df, allowMissingColumns=True)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.scratch.pin(batch.rows)
        late_table.append(
            batch_df.filter(isnotnull("late")).select("late.*"), batch.progress
        )
        unique_table.append(
            select_first_arrivals(batch_df.filter(isnull("late")).drop("late")),
            batch.progress,
        )

    return start_stream(stream_df, process_batch, progress_dir, interval)


def stream_transfer_dedup(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Replay the transfers and return one row per event, excluding rows that arrived too late."""
    warehouse = replay(
        spark, data_dir, ["token_transfers"], start_transfer_dedup, waves
    )
    return warehouse.table(UNIQUE_TRANSFERS).read()
