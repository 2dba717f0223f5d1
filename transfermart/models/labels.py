"""Classify addresses using manually curated labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, when

CONTRACT, WALLET = "dapp", "eoa"


def unambiguous_address_kinds(labels: DataFrame) -> DataFrame:
    """Return the ``kind`` (contract or wallet) per lowercased ``address``, dropping conflicts."""
    valid_labels = labels.filter(col("kind").isin(CONTRACT, WALLET))
    resolved_kind = when(F.min("kind") == F.max("kind"), F.min("kind"))
    return (
        valid_labels.groupBy(lower("address").alias("address"))
        .agg(resolved_kind.alias("kind"))
        .dropna()
    )
