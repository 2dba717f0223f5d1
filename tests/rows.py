"""Factories for synthetic rows, with defaults so that tests specify only the relevant fields."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from transfermart.functions.logs import TRANSFER_SIGNATURE
from transfermart.models.history import History
from transfermart.schemas import SOURCE_SCHEMAS

TOKEN = "0x" + "a" * 40


def at(day_and_time: str) -> datetime:
    """Parse a day and time such as ``"04 10:20"`` into a datetime in March 2025."""
    return datetime.fromisoformat(f"2025-03-{day_and_time}")


def make_df(spark: SparkSession, table_or_ddl: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts, with every column nullable."""
    schema = StructType.fromDDL(
        SOURCE_SCHEMAS.get(table_or_ddl, table_or_ddl)
    ).toNullable()
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def make_transfer(tx_hash: str, time: str | None, **overrides) -> dict:
    """Build a transfer of one whole token, with ``inserted_at`` defaulting to the block time."""
    return {
        "blockchain": "ethereum",
        "from_address": "0xsender",
        "to_address": "0xreceiver",
        "token_address": TOKEN,
        "raw_amount": 100.0,
        "transaction_hash": tx_hash,
        "event_index": 0,
        "block_timestamp": time and at(time),
        "block_number": 1.0,
        "block_hash": "0xfinal",
        "inserted_at": at(time or "01 00:00"),
        **overrides,
    }


def make_price(time: str, usd_price: float | None, **overrides) -> dict:
    """Build a price row for the test token, with ``inserted_at`` defaulting to the quote time."""
    return {
        "blockchain": "ethereum",
        "token_address": TOKEN,
        "timestamp": at(time),
        "usd_price": usd_price,
        "inserted_at": at(time),
        **overrides,
    }


def make_asset(**overrides) -> dict:
    """Build a metadata row for the test token, with two decimals by default."""
    return {
        "id": "gold",
        "symbol": "gld",
        "name": "Gold",
        "blockchain": "ethereum",
        "token_address": TOKEN,
        "decimals": 2,
        "provider": "north",
        **overrides,
    }


def history(
    spark: SparkSession, transfers: list[dict], prices: list[dict] = ()
) -> History:
    """Build a History from the given transfers and prices, with metadata for the test token."""
    return History(
        make_df(spark, "token_transfers", transfers),
        make_df(spark, "token_prices", list(prices)),
        make_df(spark, "asset_metadata", [make_asset()]),
    )


def make_log_message(**overrides) -> str:
    """Build a synthetic JSON log notification for a transfer event."""
    log = {
        "address": TOKEN,
        "topics": [TRANSFER_SIGNATURE, "0x1", "0x2"],
        "data": "0x64",
        "blockNumber": "0x1",
        "transactionHash": "a",
        "logIndex": "0x0",
    }
    return json.dumps({"params": {"result": {**log, **overrides}}})
