"""Data quality tests for the source and enriched tables. Failing rows are stored for inspection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.types import StructType

from transfermart.functions.logs import is_normalised_address
from transfermart.models.events import ADDRESSES
from transfermart.models.history import History
from transfermart.models.tables import ENRICHED, METADATA, PRICES, RAW_TRANSFERS
from transfermart.operators.checks import (
    DataTestFailure,
    DataTestSuite,
    all_failures,
    any_of,
    summarise,
)
from transfermart.operators.joins import lookup
from transfermart.plans.enrichment import build_enriched
from transfermart.schemas import SOURCE_SCHEMAS, TOKEN_KEY, TRANSFER_KEY
from transfermart.sources.tables import read_source
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

MAX_DECIMALS = 36

_FAILURE_COLUMNS = "relation string, test_name string, failing_row string"
SOURCE_FAILURES = TableSpec("source_test_failures", _FAILURE_COLUMNS)
ENRICHED_FAILURES = TableSpec("enriched_test_failures", _FAILURE_COLUMNS)


def check_sources(warehouse: Warehouse, history: History) -> DataFrame:
    """Test the three source tables, store the failing rows, and return one row per test."""
    known_tokens = history.metadata.select(
        *TOKEN_KEY, lit(True).alias("listed")
    ).distinct()

    def build_suite(
        spec: TableSpec, source_df: DataFrame, is_out_of_range: Column
    ) -> DataTestSuite:
        columns = StructType.fromDDL(SOURCE_SCHEMAS[spec.name]).names
        tests = {
            "null_value": any_of(isnull(name) for name in columns),
            "unknown_token": isnull("listed"),
            "bad_address": any_of(
                ~is_normalised_address(name) for name in columns if name in ADDRESSES
            ),
            "bad_number": is_out_of_range,
        }
        return DataTestSuite(
            spec.name,
            source_df.select(*columns),
            tests,
            key_test="duplicate_key",
            key=spec.key,
            with_context=lambda df: lookup(df, known_tokens, TOKEN_KEY),
        )

    suites = [
        build_suite(RAW_TRANSFERS, history.transfers, col("raw_amount") < 0),
        build_suite(PRICES, history.prices, col("usd_price") <= 0),
        build_suite(
            METADATA, history.metadata, ~col("decimals").between(0, MAX_DECIMALS)
        ),
    ]
    failures = warehouse.table(SOURCE_FAILURES)
    failures.replace(all_failures(suites))
    return summarise(suites, failures.read()).withColumnRenamed(
        "relation", "table_name"
    )


def check_enriched(warehouse: Warehouse, transfers: DataFrame) -> DataFrame:
    """Test the primary key of the enriched table, and of the raw transfers for comparison.

    Stores the failing rows and returns one row per test. Duplicates are expected in the raw
    transfers, but any failure in the enriched table raises `DataTestFailure`.
    """
    not_null_tests = {f"not_null_{name}": isnull(name) for name in TRANSFER_KEY}
    relations = {"raw": transfers, "enriched": warehouse.table(ENRICHED).read()}
    suites = [
        DataTestSuite(name, df, not_null_tests, key_test="unique_key", key=TRANSFER_KEY)
        for name, df in relations.items()
    ]
    failures = warehouse.table(ENRICHED_FAILURES)
    failures.replace(all_failures(suites))
    failed_tests = (
        failures.read()
        .filter("relation = 'enriched'")
        .select("test_name")
        .distinct()
        .collect()
    )
    if failed_tests:
        test_names = ", ".join(sorted(row.test_name for row in failed_tests))
        raise DataTestFailure(
            f"{ENRICHED.name} fails {test_names}; the rows are in {failures.path}"
        )
    return summarise(suites, failures.read())


def source_table_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys, nulls, unknown tokens, malformed addresses and range errors per table."""
    return check_sources(Warehouse.fresh(spark), History.read(spark, data_dir))


def enriched_table_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return not-null and uniqueness test results for the enriched table and its raw input."""
    warehouse = Warehouse.fresh(spark)
    build_enriched(warehouse, History.read(spark, data_dir))
    return check_enriched(warehouse, read_source(spark, data_dir, "token_transfers"))
