"""Build the data catalogue: a description and profiling statistics for each published column."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from transfermart.models.history import SOURCE_TABLES, History
from transfermart.models.tables import ENRICHED
from transfermart.plans.enrichment import build_enriched, drop_bookkeeping_columns
from transfermart.plans.setup import set_up_warehouse
from transfermart.schemas import SOURCE_SCHEMAS
from transfermart.storage.table import Table
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

CATALOGUE = TableSpec(
    "catalogue",
    """
    relation string,
    column_name string,
    description string,
    depends_on string,
    row_count bigint,
    null_count bigint,
    distinct_estimate bigint,
    relation_description string
    """,
    key=("relation", "column_name"),
)


def write_catalogue(warehouse: Warehouse) -> Table:
    """Describe and profile the source tables, their views and the enriched table, scanning each once.

    Descriptions come from each relation's stored spec. Bookkeeping columns are excluded.
    """
    views = History.stored(warehouse).views()
    enriched = warehouse.table(ENRICHED)
    relations = [(enriched.stored_spec, drop_bookkeeping_columns(enriched.read()))]
    relations += [(spec, views[spec.name]) for spec in warehouse.declared_views()]
    for table in map(warehouse.table, SOURCE_TABLES):
        columns = StructType.fromDDL(SOURCE_SCHEMAS[table.spec.name]).names
        relations.append((table.stored_spec, table.read().select(columns)))
    catalogue = warehouse.table(CATALOGUE)
    catalogue.replace(
        reduce(DataFrame.union, (_profile(*relation) for relation in relations))
    )
    return catalogue


def _profile(spec: TableSpec, df: DataFrame) -> DataFrame:
    def profile_column(field: StructField) -> Column:
        hashes = when(isnotnull(field.name), xxhash64(field.name))
        return struct(
            lit(spec.name).alias("relation"),
            lit(field.name).alias("column_name"),
            lit(field.metadata.get("comment")).cast("string").alias("description"),
            lit(",".join(spec.depends_on) or None).cast("string").alias("depends_on"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            hll_sketch_estimate(hll_sketch_agg(hashes)).alias("distinct_estimate"),
            lit(spec.description).alias("relation_description"),
        )

    schema = StructType.fromDDL(spec.columns)
    profiles = array(*(profile_column(schema[name]) for name in df.columns))
    return df.agg(profiles.alias("entries")).select(inline("entries"))


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and return the description and profile of every published column."""
    warehouse = Warehouse.fresh(spark)
    set_up_warehouse(warehouse, History.read(spark, data_dir))
    build_enriched(warehouse, History.stored(warehouse), full_refresh=True)
    return write_catalogue(warehouse).read().drop("relation_description")
