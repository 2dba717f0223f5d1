"""Tests for batch job outputs and idempotency."""

import json
from datetime import datetime
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import TOKEN, make_asset, make_df, history, make_price, make_transfer
from transfermart.functions.logs import TRANSFER_SIGNATURE
from transfermart.models.events import transfer_events
from transfermart.models.history import History
from transfermart.models.tables import ENRICHED, EVENTS, METADATA, RAW_TRANSFERS
from transfermart.models.valuation import with_hour
from transfermart.operators.checks import DataTestFailure
from transfermart.plans import (
    backfill,
    dashboard,
    data_tests,
    deliveries,
    ingest,
    repair,
    setup,
)
from transfermart.plans.enrichment import enrich, drop_bookkeeping_columns
from transfermart.schemas import TRANSFER_COLUMNS
from transfermart.sources.tables import read_source
from transfermart.sql_specs import load_sql_spec
from transfermart.storage.warehouse import Warehouse


@pytest.fixture
def odd(spark, data_dirs):
    return lambda name: read_source(spark, data_dirs["odd"], name)


@pytest.fixture
def odd_history(spark, data_dirs):
    return History.read(spark, data_dirs["odd"])


@pytest.fixture
def matches(data_dirs):
    return lambda df, spec_name: assert_matches_sql(
        df, data_dirs["odd"], load_sql_spec(spec_name)
    )


def test_warehouse_setup_is_idempotent(warehouse, odd_history):
    for _ in range(2):
        setup.set_up_warehouse(warehouse, odd_history)
    assert warehouse.table_names() == [
        "asset_metadata",
        "token_prices",
        "token_transfers",
    ]
    assert warehouse.read("token_transfers").count() == odd_history.transfers.count()


def test_rejects_null_in_required_column(spark, warehouse):
    with pytest.raises(Exception, match="asset_metadata.symbol must not be null"):
        setup.load_metadata(
            warehouse, make_df(spark, "asset_metadata", [make_asset(symbol=None)])
        )
    assert warehouse.table(METADATA).version == 0


def test_price_ingest_handles_overlapping_and_repeated_runs(warehouse, odd, matches):
    for until in (datetime(2025, 3, 18, 1), datetime(2025, 3, 18), None, None):
        ingest.ingest_prices(warehouse, odd("price_responses"), until)
    matches(warehouse.read("token_prices").drop("response_id"), "hourly_price_ingest")
    matches(warehouse.read("skipped_responses"), "price_response_skips")


def test_ingest_is_order_independent_and_idempotent(warehouse, odd, matches):
    for predicate in ("{} % 3 = 0", "{} >= 0", "{} >= 0"):
        ingest.ingest_prices(
            warehouse, odd("price_responses").filter(predicate.format("response_id"))
        )
        ingest.ingest_messages(
            warehouse, odd("log_messages").filter(predicate.format("message_id"))
        )
    matches(warehouse.read("token_prices").drop("response_id"), "hourly_price_ingest")
    matches(warehouse.read("skipped_responses"), "price_response_skips")
    matches(
        warehouse.read("token_transfers").select(*TRANSFER_COLUMNS),
        "live_transfer_ingest",
    )
    matches(warehouse.read("rejected_messages"), "message_quarantine")


@pytest.fixture(scope="module")
def rollups(spark, data_dirs, run_ahead):
    def build_incremental_and_full_rollups(*steps: str) -> list[list]:
        session = spark.newSession()
        data_dir = data_dirs["odd"]
        warehouse = Warehouse.fresh(session)
        read = partial(read_source, session, data_dir)
        undated_df = make_df(
            session, "token_prices", [make_price("14 22:59", 77.0, inserted_at=None)]
        )
        loaders = {
            "messages": (ingest.ingest_messages, read("log_messages")),
            "prices": (ingest.ingest_prices, read("price_responses")),
            "lost": (
                backfill.recover_lost_transfers,
                read("staged_logs"),
                read("block_headers"),
            ),
            "history": (deliveries.load_price_history, read("price_csv_lines")),
            "tokens": (deliveries.upsert_metadata, read("asset_csv_lines")),
            "undated": (setup.load_prices, undated_df, 2),
        }
        setup.set_up_warehouse(warehouse, History.read(session, data_dir))
        for load, *inputs in map(loaders.get, steps):
            load(warehouse, *inputs)
            rollup = dashboard.refresh_rollup(warehouse)
        events_df = with_hour(History.stored(warehouse).valued_events()).dropna(
            subset="hour"
        )
        return [
            rollup.read().collect(),
            dashboard.aggregate_by_chain_hour(events_df).collect(),
        ]

    return run_ahead(build_incremental_and_full_rollups)


@pytest.mark.parametrize(
    "case",
    [
        ("messages", "prices", "undated"),
        ("lost", "messages", "tokens"),
        ("history", "prices", "messages", "lost"),
    ],
    ids="-".join,
)
def test_incremental_rollup_matches_full_recompute_for_any_load_order(case, rollups):
    assert_same_rows(*rollups[case].result())


def test_backfill_loads_latest_staged_file_once(spark, warehouse, tmp_path):
    def write_staged_file(day: str, amounts: dict[str | None, str]):
        partition_dir = tmp_path / "stage" / "logs" / f"date=2025-03-{day}"
        partition_dir.mkdir(parents=True)
        log = {"address": TOKEN, "log_index": 0, "topics": [TRANSFER_SIGNATURE]}
        rows = [
            {**log, "transaction_hash": key, "data": data}
            for key, data in amounts.items()
        ]
        pq.write_table(pa.Table.from_pylist(rows), partition_dir / "logs.parquet")
        return partition_dir / "logs.parquet"

    # Corrupt the older file to verify that the backfill never opens it.
    write_staged_file("01", {"older": "0x1"}).write_bytes(b"not parquet")
    write_staged_file(
        "02",
        {
            "a": "0x5",
            "zero": "0x0",
            "bad": "0xzz",
            "huge": "0x" + "f" * 40,
            None: "0x6",
        },
    )
    metadata_df = make_df(spark, "asset_metadata", [make_asset()])
    staging_dir = str(tmp_path / "stage")
    counts = [
        backfill.backfill_newest_file(warehouse, staging_dir, metadata_df)
        for _ in range(2)
    ]
    assert counts == [2, 1], "only the row without a complete key is inserted again"
    file_name = "logs/date=2025-03-02/logs.parquet"
    quarantined_df = warehouse.read("set_aside_logs")
    assert_same_rows(
        quarantined_df.select("file_name", "transaction_hash", "reason").collect(),
        [
            (file_name, "bad", "undecodable_amount"),
            (file_name, "huge", "oversized_amount"),
        ],
    )


def test_lost_transfer_recovery_is_idempotent(warehouse, odd):
    raw_table = setup.load_transfers(warehouse, odd("token_transfers"))
    counts = [
        backfill.recover_lost_transfers(
            warehouse, odd("staged_logs"), odd("block_headers")
        ).count()
        for _ in range(2)
    ]
    assert counts[0] > 0 and counts[1] == 0
    assert raw_table.read().count() == odd("token_transfers").count() + counts[0]


def test_price_repair_matches_full_build_and_is_idempotent(
    warehouse, odd_history, matches
):
    table = repair.build_as_loaded_nightly(warehouse, odd_history)
    repair.repair_prices(table, odd_history.prices, odd_history.metadata)
    matches(drop_bookkeeping_columns(table.read()), "enriched_transfers_full")
    version = table.version
    assert (
        repair.repair_prices(table, odd_history.prices, odd_history.metadata).count()
        == 0
    )
    assert table.version == version


def test_orphan_removal_commits_once_and_is_idempotent(warehouse, odd):
    transfers = odd("token_transfers")
    headers = odd("block_headers")
    table = warehouse.table(EVENTS)
    table.replace(transfer_events(transfers, *TRANSFER_COLUMNS, "inserted_at"))
    initial_count = table.read().count()
    deleted_count = (
        repair.remove_orphans(table, transfers, headers)
        .filter("action = 'deleted'")
        .count()
    )
    assert deleted_count > 0 and table.read().count() == initial_count - deleted_count
    assert repair.remove_orphans(table, transfers, headers).count() == 0
    assert table.version == 2


def test_metadata_upsert_is_idempotent(warehouse, odd):
    table = setup.load_metadata(warehouse, odd("asset_metadata"))
    deliveries.upsert_metadata(warehouse, odd("asset_csv_lines"))
    metadata_rows = table.read().collect()
    invalid_rows = warehouse.read("invalid_asset_lines").collect()
    deliveries.upsert_metadata(warehouse, odd("asset_csv_lines"))
    assert_same_rows(table.read().collect(), metadata_rows)
    assert_same_rows(warehouse.read("invalid_asset_lines").collect(), invalid_rows)
    assert invalid_rows


def test_metadata_history_handles_duplicate_partial_and_unordered_batches(
    warehouse, odd, matches
):
    lines_df = odd("asset_csv_lines")
    for predicate in (
        "line_id >= 500",
        "day(delivered_on) > 3",
        "day(delivered_on) <= 4",
    ):
        history_table = deliveries.record_metadata_history(
            warehouse, lines_df.filter(predicate)
        )
    matches(history_table.read(), "asset_metadata_history")


def test_price_history_load_is_idempotent(warehouse, odd):
    table = setup.load_prices(warehouse, odd("token_prices"))
    lines_df = odd("price_csv_lines")
    counts = [
        deliveries.load_price_history(warehouse, lines_df).count() for _ in range(2)
    ]
    assert counts[0] > 0 and counts[1] == 0
    assert table.read().count() == odd("token_prices").count() + counts[0]
    assert warehouse.read("invalid_price_lines").count() > 0


def test_check_enriched_raises_and_stores_failing_rows(spark, warehouse):
    sources = history(
        spark, [make_transfer("twice", "01 10:00"), make_transfer(None, "01 10:00")]
    )
    table = warehouse.table(ENRICHED)
    table.append(enrich(sources))
    table.append(enrich(sources).filter("transaction_hash = 'twice'"))
    with pytest.raises(DataTestFailure, match="not_null_transaction_hash, unique_key"):
        data_tests.check_enriched(warehouse, sources.transfers)
    failures = (
        warehouse.read("enriched_test_failures")
        .filter("relation = 'enriched'")
        .collect()
    )
    hash_by_test = {
        row.test_name: json.loads(row.failing_row)["transaction_hash"]
        for row in failures
    }
    assert hash_by_test == {"not_null_transaction_hash": None, "unique_key": "twice"}


def test_source_checks_match_for_stored_tables_and_source_files(
    warehouse, odd_history, matches
):
    setup.set_up_warehouse(warehouse, odd_history)
    assert "message_id" in warehouse.table(RAW_TRANSFERS).read().columns
    matches(
        data_tests.check_sources(warehouse, History.stored(warehouse)),
        "source_table_tests",
    )
