"""Run the pipeline end to end, from the raw feeds to the dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from transfermart.models.history import History
from transfermart.models.tables import ENRICHED
from transfermart.plans.dashboard import hourly_volume
from transfermart.plans.enrichment import build_enriched, require_transfer_key
from transfermart.plans.ingest import ingest_messages, ingest_prices
from transfermart.plans.setup import set_up_warehouse
from transfermart.sources.tables import read_source
from transfermart.storage.warehouse import Warehouse


def run_all_stages(
    warehouse: Warehouse, history: History, messages: DataFrame, responses: DataFrame
) -> DataFrame:
    """Load the history, ingest both feeds, update the enriched table and aggregate it by hour.

    Every stage tracks what it has loaded, so an interrupted run can safely be restarted.
    A primary key violation anywhere in the enriched table raises an error before aggregation.
    """
    set_up_warehouse(warehouse, history)
    if not warehouse.table(ENRICHED).version:
        build_enriched(warehouse, history, full_refresh=True)
    ingest_messages(warehouse, messages)
    ingest_prices(warehouse, responses)
    enriched = build_enriched(warehouse, History.stored(warehouse)).read()
    require_transfer_key(enriched)
    return hourly_volume(enriched)


def raw_feeds_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly USD volume and distinct transactions across the history and both feeds."""
    return run_all_stages(
        Warehouse.fresh(spark),
        History.read(spark, data_dir),
        read_source(spark, data_dir, "log_messages"),
        read_source(spark, data_dir, "price_responses"),
    )
