"""An exact double-entry ledger of token transfers, built from the archived logs."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    get,
    lower,
    size,
    when,
)

from transfermart.functions.clock import day_of
from transfermart.functions.hexadecimal import hex_to_decimal
from transfermart.functions.logs import (
    ZERO_ADDRESS,
    is_transfer,
    has_sender_and_receiver,
    topic_address,
)
from transfermart.operators.parse_once import with_parsed
from transfermart.sources.tables import read_source

# Larger amounts come from spam tokens. Ten billion transfers below this limit still sum exactly in
# a 38-digit decimal.
MAX_TRANSFER_AMOUNT = Decimal(10**28)


def extract_fungible_transfers(staged_logs: DataFrame) -> DataFrame:
    """Extract deduplicated fungible token transfers from the archived logs.

    Returns ``token_address``, ``sender``, ``receiver`` (all lowercased), ``day`` and ``amount``.
    Transfer logs with a fourth topic are NFT transfers and are excluded.
    """
    logs = staged_logs.filter(
        col("address").isNotNull()
        & col("block_timestamp").isNotNull()
        & (size("topics") == 3)
        & is_transfer("topics")
        & has_sender_and_receiver("topics")
    )
    distinct_logs = logs.select(
        "transaction_hash",
        "log_index",
        "address",
        "block_number",
        "block_timestamp",
        "data",
        get("topics", 1).alias("sender"),
        get("topics", 2).alias("receiver"),
    ).distinct()
    decoded = with_parsed(distinct_logs, "amount", hex_to_decimal("data"))
    return decoded.filter(col("amount") < MAX_TRANSFER_AMOUNT).select(
        lower("address").alias("token_address"),
        lower(topic_address("sender")).alias("sender"),
        lower(topic_address("receiver")).alias("receiver"),
        day_of("block_timestamp").alias("day"),
        "amount",
    )


def read_fungible_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fungible transfers from the source archive; see `extract_fungible_transfers`."""
    return extract_fungible_transfers(read_source(spark, data_dir, "staged_logs"))


def ledger_entries(transfers: DataFrame) -> DataFrame:
    """Explode each transfer into one row per ``holder``, with amounts ``received`` and ``sent``."""
    holder, amount = col("holder"), col("amount")
    entries = transfers.withColumn(
        "holder", explode(array_distinct(array("sender", "receiver")))
    )
    return entries.select(
        "token_address",
        "holder",
        "day",
        when(holder == col("receiver"), amount).otherwise(0).alias("received"),
        when(holder == col("sender"), amount).otherwise(0).alias("sent"),
    )


def net_balances(transfers: DataFrame) -> DataFrame:
    """Aggregate total ``received``, total ``sent`` and net ``balance`` per token and holder."""
    grouped = ledger_entries(transfers).groupBy("token_address", "holder")
    return grouped.agg(
        F.sum("received").alias("received"),
        F.sum("sent").alias("sent"),
        (F.sum("received") - F.sum("sent")).alias("balance"),
        count("*").alias("move_count"),
    )


def positions(transfers: DataFrame) -> DataFrame:
    """Return positive balances, excluding burned tokens held at the zero address."""
    holdings = net_balances(transfers).filter(
        (col("balance") > 0) & (col("holder") != ZERO_ADDRESS)
    )
    return holdings.select("token_address", "holder", "balance")
