"""Parse CSV deliveries of token metadata and price history.

Whitespace is not trimmed. Headers, blank lines and lines with missing, extra or malformed fields
are marked as not ``valid`` rather than failing the load.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, when

from transfermart.functions.text_formats import (
    parse_timestamp,
    parse_csv_fields,
    parse_unsigned_decimal,
)
from transfermart.operators.parse_once import with_parsed

ASSET_FIELDS = (
    "id",
    "symbol",
    "name",
    "blockchain",
    "token_address",
    "decimals",
    "provider",
)
PRICE_FIELDS = ("blockchain", "token_address", "timestamp", "usd_price")


def parse_asset_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding typed metadata columns and a ``valid`` flag."""
    parsed = _with_fields(lines, ASSET_FIELDS)
    decimals = when(
        col("decimals").rlike(r"\A[0-9]{1,2}\z"), col("decimals").try_cast("int")
    )
    return parsed.withColumn("decimals", decimals).withColumn(
        "valid", isnotnull("decimals")
    )


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding typed price columns and a ``valid`` flag."""
    parsed = _with_fields(lines, PRICE_FIELDS).withColumns(
        {
            "timestamp": parse_timestamp(col("timestamp")),
            "usd_price": parse_unsigned_decimal(col("usd_price")),
        }
    )
    return parsed.withColumn("valid", isnotnull("timestamp") & isnotnull("usd_price"))


def _with_fields(lines: DataFrame, field_names: tuple[str, ...]) -> DataFrame:
    parsed = with_parsed(lines, "fields", parse_csv_fields("line", field_names))
    return parsed.select(*lines.columns, "fields.*")
