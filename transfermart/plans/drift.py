"""Measure drift between the stored enriched table and a full refresh."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from transfermart.functions.clock import day_of
from transfermart.functions.money import usd_total
from transfermart.models.history import History
from transfermart.models.valuation import STRICT, Leniency
from transfermart.plans.enrichment import RUN_CUTOFFS, replay_incremental_runs
from transfermart.schemas import TRANSFER_KEY
from transfermart.storage.scratch import Scratch
from transfermart.storage.warehouse import Warehouse


def drift_from_rebuild(
    enriched: DataFrame, history: History, leniency: Leniency = STRICT
) -> DataFrame:
    """Summarise the events that a full refresh would change, by chain, day and ``drift`` type.

    The types are ``missing`` (only in the rebuild), ``surplus`` (only in the table), ``other_copy``
    (the stored duplicate is not the earliest) and ``revalued`` (late-arriving prices or decimals).
    """
    compared_fields = struct("block_timestamp", "inserted_at", "amount_usd")
    stored = enriched.select(*TRANSFER_KEY, compared_fields.alias("stored"))
    scratch = Scratch(enriched.sparkSession)
    valued_events = history.valued_events(
        "inserted_at", leniency=leniency, scratch=scratch
    )
    rebuilt = valued_events.select(*TRANSFER_KEY, compared_fields.alias("rebuilt"))
    drift_type = (
        when(isnull("stored"), "missing")
        .when(isnull("rebuilt"), "surplus")
        .when(col("stored.inserted_at") != col("rebuilt.inserted_at"), "other_copy")
        .when(col("stored") != col("rebuilt"), "revalued")
    )
    compared = stored.join(rebuilt, list(TRANSFER_KEY), "full").withColumns(
        {
            "day": day_of(coalesce("rebuilt", "stored")["block_timestamp"]),
            "drift": drift_type,
        }
    )
    mismatches = compared.filter(isnotnull("drift"))
    return mismatches.groupBy("blockchain", "day", "drift").agg(
        count("*").alias("event_count"),
        usd_total("stored.amount_usd").alias("stored_usd"),
        usd_total("rebuilt.amount_usd").alias("rebuilt_usd"),
    )


def incremental_drift(
    spark: SparkSession,
    data_dir: str,
    cutoffs: tuple[datetime | None, ...] = RUN_CUTOFFS,
) -> DataFrame:
    """Report drift after incremental runs, in events and USD, to show when a full refresh is needed."""
    history = History.read(spark, data_dir)
    enriched = replay_incremental_runs(Warehouse.fresh(spark), history, cutoffs)
    return drift_from_rebuild(enriched.read(), history)
