"""Streaming ingestion of the raw feeds: log messages, price responses and staged files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lower, struct, when
from pyspark.sql.streaming import StreamingQuery

from transfermart.models.tables import (
    ARCHIVE_TRANSFERS,
    RAW_TRANSFERS,
    REJECTED_MESSAGES,
    QUARANTINED_LOGS,
)
from transfermart.operators.pick import keep_first
from transfermart.plans.backfill import (
    archive_transfers,
    validate_logs,
    select_quarantined_logs,
)
from transfermart.schemas import TOKEN_KEY, TRANSFER_COLUMNS
from transfermart.sources.log_messages import (
    accepted_transfers,
    judge_messages,
    rejected_messages,
    with_distinct_ids,
)
from transfermart.sources.price_responses import judge_responses
from transfermart.sources.replay import DEFAULT_WAVES, stage_logs_in_waves
from transfermart.sources.stage import stream_stage
from transfermart.sources.tables import Reader, read_source, source_reader
from transfermart.storage.scratch import Scratch
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse
from transfermart.streaming.runner import MicroBatch, replay, start_stream

CURRENT_PRICES = TableSpec(
    "current_prices",
    """
    blockchain string,
    token_address string,
    usd_price double,
    quoted_at timestamp_ntz,
    response_count bigint
    """,
    key=TOKEN_KEY,
)


def start_transfer_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    interval: str | None = None,
    contracts: Sequence[str] = (),
) -> StreamingQuery:
    """Append one raw transfer per accepted message and store rejected messages with their reason.

    If `contracts` is given, only transfers for those token addresses (case-insensitive) are stored.
    """
    raw_table = warehouse.table(RAW_TRANSFERS)
    rejected_table = warehouse.table(REJECTED_MESSAGES)
    contract_filter = lower("token_address").isin(
        [address.lower() for address in contracts]
    )

    def process_batch(batch: MicroBatch) -> None:
        validated_messages = judge_messages(with_distinct_ids(batch.rows)).persist()
        try:
            transfers = accepted_transfers(validated_messages)
            raw_table.append(
                transfers.filter(contract_filter) if contracts else transfers,
                batch.progress,
            )
            rejected_table.append(rejected_messages(validated_messages), batch.progress)
        finally:
            validated_messages.unpersist()

    return start_stream(messages, process_batch, progress_dir, interval)


def start_latest_price(
    responses: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest valid quote for each token. The streaming state holds one row per token."""
    valid_responses = judge_responses(responses).filter(col("reason").isNull())
    latest_quote = F.max(
        struct("quoted_at", "requested_at", "response_id", "usd_price")
    )
    current_prices = (
        valid_responses.groupBy(
            "blockchain", lower("token_address").alias("token_address")
        )
        .agg(latest_quote.alias("newest"), count("*").alias("response_count"))
        .select(*TOKEN_KEY, "newest.usd_price", "newest.quoted_at", "response_count")
    )
    table = warehouse.table(CURRENT_PRICES)

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.scratch.pin(batch.rows), progress=batch.progress)

    return start_stream(current_prices, process_batch, progress_dir, interval)


def start_staged_backfill(
    logs: DataFrame,
    warehouse: Warehouse,
    progress_dir: str,
    metadata: Reader,
    interval: str | None = None,
) -> StreamingQuery:
    """Deduplicate and insert tracked transfers from staged files, keeping the oldest file's row."""
    archive_table = warehouse.table(ARCHIVE_TRANSFERS)
    quarantine_table = warehouse.table(QUARANTINED_LOGS)
    dedup_key = ("transaction_hash", "log_index")
    order_by = (
        "file_name",
        "block_timestamp",
        "block_number",
        "address",
        "token_amount",
    )
    null_key_reason = when(isnull("transaction_hash") | isnull("log_index"), "null_key")

    def process_batch(batch: MicroBatch) -> None:
        validated_logs = validate_logs(batch.rows, metadata())
        validated_logs = batch.scratch.pin(
            validated_logs.withColumn("reason", coalesce("reason", null_key_reason))
        )
        quarantine_table.append(select_quarantined_logs(validated_logs), batch.progress)
        accepted_logs = validated_logs.filter(col("reason").isNull()).select(
            *dedup_key, *order_by, "reason"
        )
        archive_table.insert_missing(
            archive_transfers(keep_first(accepted_logs, dedup_key, order_by)),
            batch.progress,
        )

    return start_stream(logs, process_batch, progress_dir, interval)


def live_transfer_ingest(
    spark: SparkSession, data_dir: str, waves: int | None = None
) -> DataFrame:
    """Replay the log messages and return the raw transfer table."""
    warehouse = replay(spark, data_dir, ["log_messages"], start_transfer_ingest, waves)
    return warehouse.table(RAW_TRANSFERS).read().select(*TRANSFER_COLUMNS)


def stream_latest_price(
    spark: SparkSession, data_dir: str, waves: int | None = None
) -> DataFrame:
    """Replay the price responses and return the current prices table."""
    warehouse = replay(spark, data_dir, ["price_responses"], start_latest_price, waves)
    return warehouse.table(CURRENT_PRICES).read()


def stream_staged_backfill(
    spark: SparkSession, data_dir: str, waves: int = DEFAULT_WAVES
) -> DataFrame:
    """Stage and load all log files incrementally, then return the archive transfer table."""
    warehouse = Warehouse.fresh(spark)
    metadata = source_reader(spark, data_dir, "asset_metadata")
    with Scratch(spark) as scratch:
        stage_dir = scratch.location("stage")
        progress_dir = warehouse.location("progress")
        for _ in stage_logs_in_waves(
            read_source(spark, data_dir, "staged_logs"), stage_dir, waves
        ):
            logs = stream_stage(spark, stage_dir)
            start_staged_backfill(
                logs, warehouse, progress_dir, metadata
            ).awaitTermination()
    return warehouse.table(ARCHIVE_TRANSFERS).read()
