"""Conversions from base units to token amounts and USD values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from transfermart.functions import as_column


def token_amount(
    raw_amount: Column | str = "raw_amount", decimals: Column | str = "decimals"
) -> Column:
    """Convert base units to tokens, where one token is 10^decimals base units."""
    return as_column(raw_amount) / F.pow(lit(10.0), as_column(decimals))


def usd_value(
    raw_amount: Column | str = "raw_amount",
    usd_price: Column | str = "usd_price",
    decimals: Column | str = "decimals",
) -> Column:
    """Convert base units to USD, multiplying first so results are bit-identical across jobs."""
    return token_amount(as_column(raw_amount) * as_column(usd_price), decimals)


def usd_total(amount: Column | str = "amount_usd") -> Column:
    """Sum the non-null amounts in a group, returning 0.0 if there are none."""
    return coalesce(F.sum(amount), lit(0.0))
