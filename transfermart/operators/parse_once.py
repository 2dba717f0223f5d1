"""Prevent the optimizer from duplicating an expensive parsing expression."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_parsed(df: DataFrame, name: str, parse_expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many filters reference it.

    Predicate pushdown normally inlines a column's whole expression at each reference. Producing the
    column with a generator (``explode``) blocks that pushdown.
    """
    return df.withColumn(name, parse_expr).withColumn(name, explode(array(name)))
