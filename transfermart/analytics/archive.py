"""Staged archive audits: exact amounts, file inventory and reconciliation with the live feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from transfermart.functions.hexadecimal import (
    WORD_DIGITS,
    hex_to_decimal,
    hex_to_double,
    hex_to_text,
    is_hex,
)
from transfermart.functions.logs import LOG_CHAIN, is_transfer
from transfermart.models.events import transfer_events
from transfermart.sources.tables import read_source

# The feed stores amounts as doubles, so comparisons need a relative tolerance.
AMOUNT_TOLERANCE = 1e-9

_LOG_KEY = ("transaction_hash", "log_index")


def decode_log_amounts(staged_logs: DataFrame) -> DataFrame:
    """Decode each Transfer log's amount to an exact string, and to a decimal if it fits."""
    is_word = is_hex("data", WORD_DIGITS)
    logs = staged_logs.filter(is_transfer("topics"))
    logs = logs.withColumn("token_amount", when(is_word, hex_to_decimal("data")))
    status = (
        when(~is_word, "invalid")
        .when(isnull("token_amount"), "overflow")
        .otherwise("ok")
    )
    text = coalesce(col("token_amount").cast("string"), hex_to_text("data"))
    return logs.select(
        "file_name",
        *_LOG_KEY,
        status.alias("status"),
        text.alias("amount_text"),
        "token_amount"
    )


def summarise_staged_files(staged_logs: DataFrame) -> DataFrame:
    """Summarise each staged file, count its keys absent from older files, and flag the newest file."""
    has_key = isnotnull("transaction_hash") & isnotnull("log_index")
    key_columns = [when(has_key, col(name)).alias(name) for name in _LOG_KEY]
    key_stats = staged_logs.groupBy(*key_columns, "file_name").agg(
        count("*").alias("rows"),
        count_if(is_transfer("topics")).alias("transfers"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    # Duplicates are already aggregated, so a key has at most one row per file in this window.
    first_file = F.min("file_name").over(Window.partitionBy(*_LOG_KEY))
    file_stats = (
        key_stats.withColumn("first_file", first_file)
        .groupBy("file_name")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("transfers").alias("transfer_count"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
            count_if(has_key).alias("key_count"),
            count_if(has_key & (col("file_name") == col("first_file"))).alias(
                "new_key_count"
            ),
        )
    )
    newest_file = staged_logs.agg(
        F.max("file_name").alias("file_name"), lit(True).alias("is_newest")
    )
    return file_stats.join(newest_file, "file_name", "left").fillna(
        {"is_newest": False}
    )


def reconcile_feed_with_archive(
    transfers: DataFrame, staged_logs: DataFrame
) -> DataFrame:
    """Return events that are missing from the feed or the archive, or whose amounts differ."""
    keys = ["transaction_hash", "event_index"]
    events = transfer_events(
        transfers.filter(col("blockchain") == LOG_CHAIN), "raw_amount"
    )
    feed = events.select(
        *keys, col("raw_amount").alias("feed_amount"), lit(True).alias("fed")
    )
    archive = (
        staged_logs.dropna(subset=_LOG_KEY)
        .filter(is_transfer("topics") & is_hex("data", WORD_DIGITS))
        .groupBy("transaction_hash", col("log_index").alias("event_index"))
        .agg(F.max(hex_to_double("data")).alias("archive_amount"))
    )
    feed_amount = col("feed_amount")
    archive_amount = col("archive_amount")
    differs = feed_amount.isNull() | (
        F.abs(feed_amount - archive_amount) > AMOUNT_TOLERANCE * archive_amount
    )
    status = (
        when(isnull("fed"), "missing_in_feed")
        .when(archive_amount.isNull(), "missing_in_archive")
        .when(differs, "amount_differs")
    )
    joined = feed.join(archive, keys, "full").select(
        *keys, status.alias("status"), feed_amount, archive_amount
    )
    return joined.filter(isnotnull("status"))


def exact_log_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 256-bit amounts of the staged Transfer logs at full precision."""
    return decode_log_amounts(read_source(spark, data_dir, "staged_logs"))


def staged_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged files, their overlap with older files, and which the newest-file load selects."""
    return summarise_staged_files(read_source(spark, data_dir, "staged_logs"))


def feed_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the live feed's transfers and the staged archive."""
    return reconcile_feed_with_archive(
        read_source(spark, data_dir, "token_transfers"),
        read_source(spark, data_dir, "staged_logs"),
    )
