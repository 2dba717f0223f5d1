"""Load user-supplied CSV files of token metadata and price history, and report coverage changes.

Lines are validated the same way as CSV deliveries. When several share a token or quote key, the
last one by file name and line number takes precedence. Reloading the same files is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from transfermart.functions.money import usd_total
from transfermart.models.events import lower_addresses
from transfermart.models.history import History
from transfermart.models.tables import ENRICHED
from transfermart.models.valuation import Leniency
from transfermart.plans.deliveries import apply_assets, apply_prices
from transfermart.plans.enrichment import build_enriched
from transfermart.schemas import TOKEN_KEY
from transfermart.sources.csv_deliveries import parse_asset_lines, parse_price_lines
from transfermart.sources.text_files import LINE_ORDER, read_numbered_lines
from transfermart.storage.scratch import Scratch
from transfermart.storage.versions import TableSpec
from transfermart.storage.warehouse import Warehouse

INVALID_FILE_LINES = TableSpec(
    "invalid_file_lines", "file string, line_number bigint, line string", key=LINE_ORDER
)


def load_csv_files(
    warehouse: Warehouse, token_path: str | None = None, price_path: str | None = None
) -> None:
    """Upsert token metadata and insert missing quotes. Each path is a file, glob or directory.

    Invalid lines, including headers, are quarantined with their file and line number.
    """
    quarantine = warehouse.table(INVALID_FILE_LINES)
    for path, parse, apply in (
        (token_path, parse_asset_lines, apply_assets),
        (price_path, parse_price_lines, apply_prices),
    ):
        if path is None:
            continue
        with Scratch(warehouse.spark) as scratch:
            lines = read_numbered_lines(warehouse.spark, path, scratch)
            parsed = scratch.pin(parse(lines))
            invalid_lines = parsed.filter("NOT valid").select(lines.columns)
            quarantine.replace_matching(parsed.select("file").distinct(), invalid_lines)
            apply(warehouse, parsed, LINE_ORDER)


def refresh_from_csv_files(
    warehouse: Warehouse,
    token_path: str | None,
    price_path: str | None,
    leniency: Leniency | None = None,
) -> DataFrame:
    """Run `load_csv_files`, rebuild the enriched table, and return the `coverage_change` report."""
    before = warehouse.table(ENRICHED).read()
    load_csv_files(warehouse, token_path, price_path)
    after = build_enriched(
        warehouse, History.stored(warehouse), True, leniency=leniency
    )
    return coverage_change(before, after.read())


def coverage_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare scaled and priced event counts and USD totals per token, ignoring address case."""
    combined = before.withColumn("side", lit("before")).unionByName(
        after.withColumn("side", lit("after"))
    )
    measures = [("scaled", count, "amount"), ("priced", count, "amount_usd")]
    agg_exprs = (
        aggregate(when(col("side") == side, col(column))).alias(f"{name}_{side}")
        for name, aggregate, column in [*measures, ("usd", usd_total, "amount_usd")]
        for side in ("before", "after")
    )
    event_count = count_if(col("side") == "after").alias("event_count")
    return lower_addresses(combined).groupBy(*TOKEN_KEY).agg(event_count, *agg_exprs)
