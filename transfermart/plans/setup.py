"""Create a warehouse's typed source tables and backfill them with historical data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from transfermart.models.history import History
from transfermart.models.tables import (
    METADATA,
    PRICE_VIEW,
    PRICES,
    RAW_TRANSFERS,
    TRANSFER_VIEW,
)
from transfermart.schemas import SOURCE_SCHEMAS
from transfermart.storage.table import Table
from transfermart.storage.versions import Progress
from transfermart.storage.warehouse import Warehouse

_HISTORY = "history"


def load_transfers(warehouse: Warehouse, transfers: DataFrame, part: int = 1) -> Table:
    """Append historical transfers to the raw transfer table, unless `part` is already loaded."""
    table = warehouse.table(RAW_TRANSFERS)
    df = transfers.withColumn("message_id", lit(None).cast("bigint"))
    table.append(df, Progress(_HISTORY, part))
    return table


def load_prices(warehouse: Warehouse, prices: DataFrame, part: int = 1) -> Table:
    """Append historical quotes to the price table, unless `part` is already loaded."""
    table = warehouse.table(PRICES)
    df = prices.withColumn("response_id", lit(None).cast("bigint"))
    table.append(df, Progress(_HISTORY, part))
    return table


def load_metadata(warehouse: Warehouse, metadata: DataFrame) -> Table:
    """Append manually entered token metadata to the metadata table, unless already loaded."""
    table = warehouse.table(METADATA)
    table.append(metadata, Progress(_HISTORY, 1))
    return table


def upsert_tokens(warehouse: Warehouse, records: Sequence[Sequence[str]]) -> Table:
    """Upsert a small set of manually entered records into the metadata table by token key.

    Each record lists its values as strings, in the table's column order.
    """
    schema = StructType.fromDDL(METADATA.columns)
    raw_df = warehouse.spark.createDataFrame(records, schema.names)
    table = warehouse.table(METADATA)
    table.upsert(
        raw_df.select(*(col(field.name).cast(field.dataType) for field in schema))
    )
    return table


def set_up_warehouse(warehouse: Warehouse, history: History) -> list[Table]:
    """Create and load the source tables and declare their views. This is idempotent.

    Keys are declared but not enforced, so duplicates are kept. A null in a required column fails
    that table's load without writing any rows.
    """
    for view in (TRANSFER_VIEW, PRICE_VIEW):
        warehouse.declare_view(view)
    return [
        load_metadata(warehouse, history.metadata),
        load_prices(warehouse, history.prices),
        load_transfers(warehouse, history.transfers),
    ]


def describe_source_table(table: Table) -> DataFrame:
    """Return one row per source column with its constraints, row count and null count."""
    column_stats = [
        struct(
            lit(table.spec.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(field.name in table.spec.key).alias("is_key"),
            lit(not field.nullable).alias("is_required"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
        )
        for field in StructType.fromDDL(SOURCE_SCHEMAS[table.spec.name])
    ]
    return (
        table.read()
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )


def warehouse_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up a warehouse, register its tables as SQL views, and return their column statistics."""
    warehouse = Warehouse.fresh(spark)
    tables = set_up_warehouse(warehouse, History.read(spark, data_dir))
    warehouse.register_views()
    return reduce(DataFrame.unionByName, map(describe_source_table, tables))
