"""Column expressions that use only built-in Spark functions and run inside the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, transform


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating `value` once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]
