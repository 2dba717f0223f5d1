"""Backfill tables from the staged log archive using insert-only merges."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from transfermart.functions.clock import timestamp_literal, utc_now
from transfermart.functions.hexadecimal import (
    WORD_DIGITS,
    hex_to_decimal,
    hex_to_double,
    is_hex,
)
from transfermart.functions.logs import (
    LOG_CHAIN,
    is_transfer,
    has_sender_and_receiver,
    topic_address,
)
from transfermart.models.blocks import with_header
from transfermart.models.tables import (
    ARCHIVE_TRANSFERS,
    RAW_TRANSFERS,
    QUARANTINED_LOGS,
)
from transfermart.operators.joins import semi_join
from transfermart.operators.parse_once import with_parsed
from transfermart.operators.pick import keep_first
from transfermart.plans.setup import load_transfers
from transfermart.schemas import TRANSFER_COLUMNS, TRANSFER_KEY
from transfermart.sources.replay import stage_logs_in_waves
from transfermart.sources.stage import read_latest_file
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch
from transfermart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def validate_logs(logs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the non-zero Transfer logs of tracked tokens, each with a decoded ``token_amount`` or
    a rejection ``reason``."""
    tracked_tokens = metadata.filter(_on_log_chain()).select(
        col("token_address").alias("address")
    )
    transfers = semi_join(
        logs.filter(is_transfer("topics")), tracked_tokens, ["address"]
    )
    decoded = with_parsed(transfers, "token_amount", hex_to_decimal("data"))
    amount = col("token_amount")
    reason = when(~is_hex("data"), "undecodable_amount").when(
        amount.isNull(), "oversized_amount"
    )
    return decoded.filter(~amount.eqNullSafe(0)).withColumn("reason", reason)


def select_quarantined_logs(validated_logs: DataFrame) -> DataFrame:
    """Return the logs that failed validation, with their original columns and rejection reason."""
    return validated_logs.filter(col("reason").isNotNull()).drop("token_amount")


def archive_transfers(validated_logs: DataFrame) -> DataFrame:
    """Return the logs that passed validation, projected to the archive transfer table's schema."""
    return validated_logs.filter(col("reason").isNull()).select(
        col("address").alias("contract_address"),
        "block_number",
        "block_timestamp",
        col("log_index").alias("event_index"),
        "transaction_hash",
        "token_amount",
    )


def backfill_newest_file(
    warehouse: Warehouse, stage_dir: str, metadata: DataFrame
) -> int:
    """Insert transfers with new keys from the latest staged file and return the inserted row count.

    Older files are ignored, so a file that is never the latest during a run is never loaded.
    The streaming backfill loads every file.
    """
    with Scratch(warehouse.spark) as scratch:
        validated_logs = scratch.pin(
            validate_logs(read_latest_file(warehouse.spark, stage_dir), metadata)
        )
        file_names = validated_logs.select("file_name").distinct()
        warehouse.table(QUARANTINED_LOGS).replace_matching(
            file_names, select_quarantined_logs(validated_logs)
        )
        inserted = warehouse.table(ARCHIVE_TRANSFERS).insert_missing(
            archive_transfers(validated_logs)
        )
    inserted_count = inserted.count()
    logger.info(
        "inserted %d transfers from the newest file in %s", inserted_count, stage_dir
    )
    return inserted_count


def decode_archive(staged_logs: DataFrame) -> DataFrame:
    """Decode archived logs into transfers the same way as the listener, and deduplicate by key."""
    logs = staged_logs.dropna(
        subset=["address", "transaction_hash", "log_index"]
    ).filter(
        is_transfer("topics")
        & has_sender_and_receiver("topics")
        & is_hex("data", WORD_DIGITS)
    )
    decoded = logs.select(
        lit(LOG_CHAIN).alias("blockchain"),
        "transaction_hash",
        col("log_index").alias("event_index"),
        "block_timestamp",
        "block_number",
        col("address").alias("token_address"),
        topic_address(get("topics", 1)).alias("from_address"),
        topic_address(get("topics", 2)).alias("to_address"),
        hex_to_double("data").alias("raw_amount"),
    )
    return keep_first(decoded, TRANSFER_KEY, order=decoded.columns[len(TRANSFER_KEY) :])


def recover_lost_transfers(
    warehouse: Warehouse, staged_logs: DataFrame, headers: DataFrame
) -> DataFrame:
    """Insert and return the archived transfers that are missing from the raw table."""
    raw_table = warehouse.table(RAW_TRANSFERS)
    existing_keys = (
        raw_table.read().filter(_on_log_chain()).select(*TRANSFER_KEY).distinct()
    )
    missing_transfers = decode_archive(staged_logs).join(
        existing_keys, list(TRANSFER_KEY), "anti"
    )
    new_rows = with_header(
        missing_transfers, headers.filter(_on_log_chain())
    ).withColumns(
        {
            "block_number": col("block_number").cast("double"),
            "block_hash": col("header_hash"),
            "inserted_at": timestamp_literal(utc_now()),
            "message_id": lit(None).cast("bigint"),
        }
    )
    inserted = raw_table.append(new_rows.drop("header_hash", "header_timestamp"))
    logger.info("inserted %d transfers that the listener lost", inserted.count())
    return inserted.select(*TRANSFER_COLUMNS)


def _on_log_chain() -> Column:
    return col("blockchain") == LOG_CHAIN


def staged_backfill_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill before and after the latest file is staged, and return the archive transfer table."""
    warehouse = Warehouse.fresh(spark)
    metadata = read_source(spark, data_dir, "asset_metadata")
    with Scratch(spark) as scratch:
        stage_dir = scratch.location("stage")
        for _ in stage_logs_in_waves(
            read_source(spark, data_dir, "staged_logs"), stage_dir, waves=2
        ):
            backfill_newest_file(warehouse, stage_dir, metadata)
    return warehouse.table(ARCHIVE_TRANSFERS).read()


def archive_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the raw table from the archive and return the transfers the listener missed."""
    warehouse = Warehouse.fresh(spark)
    load_transfers(warehouse, read_source(spark, data_dir, "token_transfers"))
    return recover_lost_transfers(
        warehouse,
        read_source(spark, data_dir, "staged_logs"),
        read_source(spark, data_dir, "block_headers"),
    )
