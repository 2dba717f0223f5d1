"""Helpers for running streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from transfermart.session import session_settings
from transfermart.sources.replay import Feed, write_feeds_in_waves
from transfermart.sources.tables import read_source, stream_in_place, stream_source
from transfermart.storage.scratch import Scratch
from transfermart.storage.versions import Progress
from transfermart.storage.warehouse import Warehouse

# State can grow large, so store it in RocksDB instead of on the heap unless the session overrides it.
# Disk preallocation is disabled because it would cost megabytes for each of many small partitions.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The arrival timestamp column that determines each source table's replay order.
_ARRIVAL_TIME_COLUMNS = {
    "token_transfers": "inserted_at",
    "token_prices": "inserted_at",
    "log_messages": "received_at",
    "price_responses": "requested_at",
}


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a streaming query.

    Passing `progress` to a table write makes the write idempotent if the batch is retried.
    `scratch` is scoped to the batch. The `rows` of a stateful stream must be evaluated exactly
    once. To ensure this, use `scratch.pin` to materialise them or a DataFrame derived from all of
    them.
    """

    rows: DataFrame
    progress: Progress
    scratch: Scratch


def start_stream(
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and checkpoints to `progress_dir`.

    The query triggers every `interval`. Without one, it processes all available data and stops.
    """
    spark = stream.sparkSession

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs are scoped to a checkpoint directory, as is the query ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with Scratch(spark) as scratch:
            process_batch(MicroBatch(batch_df, Progress(query_id, batch_id), scratch))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    default_conf = {
        key: value
        for key, value in _ROCKSDB_STATE_STORE_CONF.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, default_conf):
        return writer.option("checkpointLocation", progress_dir).start()


def replay(
    spark: SparkSession,
    data_dir: str,
    sources: list[str],
    start_query: Callable[..., StreamingQuery],
    waves: int | None,
) -> Warehouse:
    """Replay source tables through a streaming job and return its warehouse.

    The input is split into `waves` increments, and the job is restarted for each one. If `waves`
    is None, the tables are streamed in place without being copied. `start_query` is called with one
    stream per source, followed by the warehouse and the checkpoint directory.
    """
    warehouse = Warehouse.fresh(spark)
    progress_dir = warehouse.location("progress")
    if waves is None:
        streams = [stream_in_place(spark, data_dir, name) for name in sources]
        start_query(*streams, warehouse, progress_dir).awaitTermination()
        return warehouse
    with Scratch(spark) as scratch:
        landing_dirs = {name: scratch.location(name) for name in sources}
        feeds = [
            Feed(
                read_source(spark, data_dir, name),
                _ARRIVAL_TIME_COLUMNS[name],
                landing_dir,
            )
            for name, landing_dir in landing_dirs.items()
        ]
        for _ in write_feeds_in_waves(*feeds, waves=waves):
            streams = [
                stream_source(spark, landing_dir, name)
                for name, landing_dir in landing_dirs.items()
            ]
            start_query(*streams, warehouse, progress_dir).awaitTermination()
    return warehouse
