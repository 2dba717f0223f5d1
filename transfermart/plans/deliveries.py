"""Load CSV deliveries of token metadata and price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lead, lit, struct

from transfermart.functions.clock import timestamp_literal, utc_now
from transfermart.models.tables import METADATA, PRICES
from transfermart.operators.checks import find_duplicate_keys, require_primary_key
from transfermart.operators.joins import semi_join, anti_join
from transfermart.operators.pick import keep_last
from transfermart.plans.setup import load_metadata, load_prices
from transfermart.schemas import ASSET_CSV_LINES, PRICE_CSV_LINES, PRICE_KEY, TOKEN_KEY
from transfermart.sources.csv_deliveries import (
    ASSET_FIELDS,
    PRICE_FIELDS,
    parse_asset_lines,
    parse_price_lines,
)
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch
from transfermart.storage.table import Table
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

# Token attributes supplied by a delivery, as column names and as DDL.
METADATA_ATTRIBUTES = ("id", "symbol", "name", "decimals", "provider")
_ATTRIBUTE_COLUMNS = (
    "id string, symbol string, name string, decimals int, provider string"
)

INVALID_ASSET_LINES = TableSpec(
    "invalid_asset_lines", ASSET_CSV_LINES, key=("line_id",)
)
INVALID_PRICE_LINES = TableSpec(
    "invalid_price_lines", PRICE_CSV_LINES, key=("line_id",)
)

DELIVERED_METADATA = TableSpec(
    "delivered_asset_facts",
    f"blockchain string, token_address string, delivered_on date, line_id bigint, {_ATTRIBUTE_COLUMNS}",
    key=(*TOKEN_KEY, "delivered_on"),
)

METADATA_HISTORY = TableSpec(
    "asset_metadata_history",
    f"blockchain string, token_address string, valid_from date, valid_to date, {_ATTRIBUTE_COLUMNS}",
    key=(*TOKEN_KEY, "valid_from"),
)


def upsert_metadata(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines, quarantine invalid ones, and upsert the rest with `apply_assets`."""
    parsed = parse_asset_lines(lines)
    _quarantine(warehouse.table(INVALID_ASSET_LINES), parsed, lines.columns)
    return apply_assets(warehouse, parsed, ["delivered_on", "line_id"])


def apply_assets(
    warehouse: Warehouse, parsed: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Upsert each token's last valid line by `order` into the metadata table and validate its key.

    Tokens with duplicate manual entries and no valid delivered line are deduplicated, keeping the
    row with the highest decimals. Returns the table with the ``action`` taken for each token.
    """
    table = warehouse.table(METADATA)
    existing = table.read()
    valid_lines = parsed.filter("valid").select(*order, *ASSET_FIELDS)
    incoming = Scratch(warehouse.spark).pin(
        keep_last(valid_lines, TOKEN_KEY, order).drop(*order)
    )

    duplicate_keys = anti_join(
        find_duplicate_keys(existing, TOKEN_KEY), incoming, TOKEN_KEY
    )
    duplicate_rows = semi_join(existing, duplicate_keys, TOKEN_KEY)
    deduplicated = keep_last(
        duplicate_rows, TOKEN_KEY, ["decimals", "provider", "id", "symbol", "name"]
    )
    table.upsert(incoming.unionByName(deduplicated))
    updated = table.read()
    require_primary_key(updated, TOKEN_KEY)

    existing_keys = existing.select(
        *TOKEN_KEY, lit("replaced").alias("action")
    ).distinct()
    actions = (
        incoming.select(*TOKEN_KEY)
        .join(existing_keys, list(TOKEN_KEY), "left")
        .fillna("inserted")
    )
    report = updated.join(actions, list(TOKEN_KEY), "left").fillna({"action": "kept"})
    return report.select(*TOKEN_KEY, *METADATA_ATTRIBUTES, "action")


def record_metadata_history(warehouse: Warehouse, lines: DataFrame) -> Table:
    """Apply deliveries to the token metadata history (SCD Type 2).

    Records from every delivery are retained and used to rebuild the versions of affected tokens,
    so duplicate, partial and out-of-order deliveries are safe.
    """
    deliveries = warehouse.table(DELIVERED_METADATA)
    history = warehouse.table(METADATA_HISTORY)
    valid_lines = (
        parse_asset_lines(lines)
        .filter("valid")
        .select("delivered_on", "line_id", *ASSET_FIELDS)
    )
    with Scratch(warehouse.spark) as scratch:
        incoming = scratch.pin(valid_lines)
        combined = semi_join(deliveries.read(), incoming, TOKEN_KEY).unionByName(
            incoming
        )
        latest = scratch.pin(keep_last(combined, DELIVERED_METADATA.key, ["line_id"]))
        deliveries.upsert(latest)
        history.replace_matching(latest.select(*TOKEN_KEY), metadata_versions(latest))
    return history


def metadata_versions(delivered_metadata: DataFrame) -> DataFrame:
    """Collapse one row per token and delivery into one row per period of unchanged attributes."""
    window = Window.partitionBy(*TOKEN_KEY).orderBy("delivered_on")
    attributes = struct(*METADATA_ATTRIBUTES)
    flagged = delivered_metadata.withColumn(
        "changes", ~attributes.eqNullSafe(lag(attributes).over(window))
    )
    return flagged.filter("changes").select(
        *TOKEN_KEY,
        col("delivered_on").alias("valid_from"),
        lead("delivered_on").over(window).alias("valid_to"),
        *METADATA_ATTRIBUTES,
    )


def load_price_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines, quarantine invalid ones, and load the rest with `apply_prices`."""
    parsed = parse_price_lines(lines)
    _quarantine(warehouse.table(INVALID_PRICE_LINES), parsed, lines.columns)
    return apply_prices(warehouse, parsed, ["line_id", "provider"]).drop("line_id")


def apply_prices(
    warehouse: Warehouse, parsed: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Insert quotes missing from the price table and return them with the `order` columns.

    Valid lines are deduplicated by key, keeping the last by `order`. Existing quotes are never updated.
    """
    table = warehouse.table(PRICES)
    valid_lines = parsed.filter("valid").select(*PRICE_FIELDS, *order)
    existing_keys = table.read().select(*PRICE_KEY).distinct()
    missing_quotes = keep_last(valid_lines, PRICE_KEY, order).join(
        existing_keys, list(PRICE_KEY), "anti"
    )
    new_quotes = Scratch(warehouse.spark).pin(missing_quotes)
    null_id = lit(None).cast("bigint")
    new_rows = new_quotes.withColumns(
        {"inserted_at": timestamp_literal(utc_now()), "response_id": null_id}
    )
    table.append(new_rows.drop(*order))
    return new_quotes


def _quarantine(table: Table, parsed: DataFrame, columns: list[str]) -> None:
    table.upsert(parsed.filter(~col("valid")).select(*columns))


def asset_csv_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the CSV deliveries and return the metadata table with the action taken per token."""
    warehouse = Warehouse.fresh(spark)
    load_metadata(warehouse, read_source(spark, data_dir, "asset_metadata"))
    return upsert_metadata(warehouse, read_source(spark, data_dir, "asset_csv_lines"))


def asset_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each delivered token's metadata, with its validity period."""
    lines = read_source(spark, data_dir, "asset_csv_lines")
    return record_metadata_history(Warehouse.fresh(spark), lines).read()


def price_history_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV price histories and return the quotes inserted into the price table."""
    warehouse = Warehouse.fresh(spark)
    load_prices(warehouse, read_source(spark, data_dir, "token_prices"))
    return load_price_history(
        warehouse, read_source(spark, data_dir, "price_csv_lines")
    )
