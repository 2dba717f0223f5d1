"""Shuffle volume tests for the enriched table jobs, with automatic broadcast joins disabled."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit, sha2, spark_partition_id

from tests.rows import at, make_df, history, make_price, make_transfer
from transfermart.models.history import History
from transfermart.models.tables import ENRICHED
from transfermart.models.valuation import LENIENT
from transfermart.operators import clustering, key_filter
from transfermart.plans.drift import drift_from_rebuild
from transfermart.plans.enrichment import build_enriched, enrich, require_transfer_key
from transfermart.plans.monitoring import Alert
from transfermart.plans.repair import build_as_loaded_nightly, repair_prices
from transfermart.plans.schedule import scheduled_run
from transfermart.plans.setup import set_up_warehouse
from transfermart.sources.tables import stream_source
from transfermart.storage.warehouse import Warehouse
from transfermart.streaming.enrichment import start_enriched_upsert

EVENTS, BULK_BYTES = 1000, 2048


@pytest.fixture
def session(spark):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return no_broadcast_session


@pytest.fixture
def warehouse(session, tmp_path) -> Warehouse:
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Return a function that measures the bytes shuffled since its previous call.

    The result is expressed as a multiple of the padded column's total size.
    """
    disk_manager = spark._jsc.sc().env().blockManager().diskBlockManager()
    dirs = [Path(x) for x in disk_manager.localDirsString()]
    sizes = {}
    write = DataFrameWriter.parquet

    def get_shuffle_bytes() -> int:
        for file in (
            x for local_dir in dirs for x in local_dir.glob("*/shuffle_*.data")
        ):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return sum(sizes.values())

    def write_and_record_shuffle(*args, **options) -> None:
        write(*args, **options)
        get_shuffle_bytes()

    def measure_shuffle_ratio() -> float:
        byte_totals.append(get_shuffle_bytes())
        return (byte_totals[-1] - byte_totals[-2]) / (EVENTS * BULK_BYTES)

    byte_totals = [get_shuffle_bytes()]
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_shuffle)
    return measure_shuffle_ratio


def make_padded_history(session, column: str = "block_hash") -> History:
    """Build a history of 2 USD transfers, with `column` padded so that it dominates the row size."""
    rows = [
        make_transfer(str(n), "01 10:00" if n else "01 09:00")
        for n in (*range(EVENTS), 1, 2)
    ]
    base = history(
        session, rows, [make_price("01 09:00", 2.0), make_price("01 10:00", 2.0)]
    )
    hashes = (sha2(concat("transaction_hash", lit(f" {n}")), 512) for n in range(16))
    return replace(base, transfers=base.transfers.withColumn(column, concat(*hashes)))


def read_enriched_totals(warehouse) -> tuple[int, float]:
    return tuple(
        warehouse.table(ENRICHED).read().agg(count("*"), F.sum("amount_usd")).first()
    )


def test_lenient_full_refresh_shuffles_transfers_once(session, warehouse, shuffles):
    build_enriched(
        warehouse, make_padded_history(session), full_refresh=True, leniency=LENIENT
    )
    assert 0.9 < shuffles() < 1.5
    assert read_enriched_totals(warehouse) == (EVENTS, 2 * EVENTS)


def test_skewed_token_is_split_and_saturated_filter_drops_no_events(
    sliced_finely, monkeypatch
):
    monkeypatch.setattr(clustering, "MOST_TASK_ROWS", 100)
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 1)
    rows = [
        make_transfer(str(n % 800), "01 10:00" if n % 2 else None) for n in range(1000)
    ]
    enriched = enrich(
        history(sliced_finely, rows, [make_price("01 10:00", 2.0)]), LENIENT
    )
    result = enriched.select(
        spark_partition_id().alias("task"), "amount", "amount_usd"
    ).toPandas()
    assert (len(result), result["amount"].sum(), result["amount_usd"].sum()) == (
        800,
        800,
        800,
    )
    assert result["task"].value_counts().max() < 150


def test_nightly_build_and_price_repair_each_shuffle_transfers_once(
    session, warehouse, shuffles
):
    sources = make_padded_history(session)
    table = build_as_loaded_nightly(warehouse, sources)
    assert shuffles() < 1.5
    prices = sources.prices.union(
        make_df(session, "token_prices", [make_price("01 09:30", 5.0)])
    )
    assert repair_prices(table, prices, sources.metadata).collect() == [
        ("ethereum", "0", 0, 2, 5)
    ]
    assert shuffles() < 1.5
    assert read_enriched_totals(warehouse) == (EVENTS, 2 * EVENTS + 3)


def test_drift_report_deduplication_shuffles_only_duplicates(
    session, warehouse, shuffles
):
    sources = make_padded_history(session, "transaction_hash")
    table = build_enriched(warehouse, sources)
    shuffles()
    drift = drift_from_rebuild(table.read(), sources)
    assert drift.collect() == []
    assert shuffles() < 3.6


def test_lookback_does_not_shuffle_unchanged_rows(session, warehouse, shuffles):
    build_enriched(warehouse, make_padded_history(session))
    shuffles()
    replayed = history(
        session, [make_transfer("7", "01 09:30")], [make_price("01 09:00", 5.0)]
    )
    build_enriched(warehouse, replayed, lookback=timedelta(hours=1))
    assert shuffles() < 0.1
    assert read_enriched_totals(warehouse) == (EVENTS, 2 * EVENTS + 3)


def test_scheduled_run_shuffles_transfers_once(session, warehouse, shuffles):
    set_up_warehouse(warehouse, make_padded_history(session))
    feeds = [make_df(session, name, []) for name in ("price_responses", "log_messages")]
    shuffles()
    with pytest.raises(Alert, match="nothing was written"):
        scheduled_run(warehouse, *feeds)
    assert shuffles() < 1.5
    assert read_enriched_totals(warehouse) == (EVENTS, 2 * EVENTS)


def test_incremental_runs_shuffle_transfers_once(session, warehouse, shuffles):
    sources = make_padded_history(session)
    for cutoff in (at("01 09:30"), None):
        build_enriched(warehouse, sources.known_before(cutoff))
    assert shuffles() < 1.5
    assert read_enriched_totals(warehouse) == (EVENTS, 2 * EVENTS)


def test_key_validation_does_not_shuffle_valid_keys(session, shuffles):
    transfers = make_padded_history(session, "blockchain").transfers
    require_transfer_key(transfers.where("transaction_hash NOT IN ('1', '2')"))
    assert shuffles() < 0.1


def test_stream_shuffles_transfers_by_key_and_by_hour(
    session, warehouse, shuffles, tmp_path
):
    sources = make_padded_history(session)
    input_dir = str(tmp_path / "inbox")
    sources.transfers.write.parquet(input_dir)
    stream = stream_source(session, input_dir, "token_transfers")
    checkpoint = str(tmp_path / "progress")
    readers = lambda: sources.prices, lambda: sources.metadata
    start_enriched_upsert(stream, warehouse, checkpoint, *readers).awaitTermination()
    assert shuffles() < 2.6
    assert read_enriched_totals(warehouse) == (EVENTS, 2 * EVENTS)
