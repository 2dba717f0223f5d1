"""Tests for valuation rules and incremental enrichment, using minimal datasets."""

from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name, lit

from tests.comparing import assert_same_rows
from tests.rows import (
    TOKEN,
    make_asset,
    at,
    make_df,
    history,
    make_price,
    make_transfer,
)
from transfermart.models.history import History
from transfermart.models.tables import ENRICHED
from transfermart.models.valuation import STRICT, Leniency
from transfermart.operators.checks import DataTestFailure
from transfermart.operators.days import DayRange
from transfermart.plans.dashboard import dashboard_metrics, refresh_rollup
from transfermart.plans.enrichment import build_enriched, enrich, export_days
from transfermart.plans.setup import load_prices, load_transfers, set_up_warehouse
from transfermart.storage.files import Folder
from transfermart.storage.table import SchemaMismatch


def values(df, column="amount_usd"):
    return dict(df.select("transaction_hash", column).collect())


def test_uses_latest_price_in_hour_even_if_after_transfer_or_null(spark):
    transfers = [
        make_transfer("first instant", "01 10:00"),
        make_transfer("last instant", "01 10:59:59.999999"),
        make_transfer("null price", "01 11:00"),
        make_transfer("no quote", "01 12:00"),
        make_transfer("no time", None),
        make_transfer("other case", "01 10:00", token_address=TOKEN.upper()),
    ]
    prices = [make_price("01 10:05", 1.0), make_price("01 10:55", 2.0)]
    prices += [make_price("01 11:05", 3.0), make_price("01 11:55", None)]
    enriched_df = enrich(history(spark, transfers, prices))
    assert_same_rows(
        enriched_df.select("transaction_hash", "amount", "amount_usd").collect(),
        [
            ("first instant", 1.0, 2.0),
            ("last instant", 1.0, 2.0),
            ("null price", 1.0, None),
            ("no quote", None, None),
            ("no time", None, None),
            ("other case", None, None),
        ],
    )


def test_duplicate_prices_and_metadata_cause_no_join_fanout(spark):
    sources = history(
        spark, [make_transfer("a", "01 10:00")] * 2, [make_price("01 10:05", 1.0)] * 3
    )
    metadata_df = make_df(
        spark, "asset_metadata", [make_asset(), make_asset(decimals=3)]
    )
    assert enrich(replace(sources, metadata=metadata_df)).select(
        "amount_usd"
    ).collect() == [(0.1,)]


def test_keeps_earliest_duplicate_within_run_and_upserts_across_runs(spark, warehouse):
    duplicates = [make_transfer("a", "01 10:02"), make_transfer("a", "01 10:01")]
    table = build_enriched(warehouse, history(spark, duplicates))
    assert values(table.read(), "block_timestamp") == {"a": at("01 10:01")}
    build_enriched(
        warehouse, history(spark, [*duplicates, make_transfer("at mark", "01 10:01")])
    )
    assert values(table.read(), "block_timestamp") == {"a": at("01 10:02")}


def test_late_transfers_and_prices_require_lookback_or_full_refresh(spark, warehouse):
    table = build_enriched(warehouse, history(spark, [make_transfer("a", "05 10:00")]))
    transfers = [
        make_transfer("a", "05 10:00"),
        make_transfer("late", "05 09:00"),
        make_transfer("old", None),
    ]
    updated_sources = history(spark, transfers, [make_price("05 10:30", 2.0)])
    assert values(build_enriched(warehouse, updated_sources).read()) == {"a": None}
    build_enriched(warehouse, updated_sources, lookback=timedelta(hours=2))
    assert values(table.read()) == {"a": 2.0, "late": None}
    build_enriched(warehouse, updated_sources, full_refresh=True)
    assert values(table.read()) == {"a": 2.0, "late": None, "old": None}


def test_table_without_watermark_loads_all_rows(spark, warehouse):
    build_enriched(warehouse, history(spark, []))
    build_enriched(warehouse, history(spark, [make_transfer("a", None)]))
    sources = history(spark, [make_transfer("a", None), make_transfer("b", "01 10:00")])
    assert build_enriched(warehouse, sources).read().count() == 2


def test_schema_change_requires_full_refresh(spark, warehouse):
    sources = history(spark, [make_transfer("a", "01 10:00")])
    old_spec = replace(ENRICHED, columns=f"{ENRICHED.columns}, note string")
    warehouse.table(old_spec).replace(enrich(sources).withColumn("note", lit("old")))
    with pytest.raises(SchemaMismatch, match="note"):
        build_enriched(warehouse, sources)
    assert (
        "note"
        not in build_enriched(warehouse, sources, full_refresh=True).read().columns
    )


def test_valuation_options_persist_until_full_refresh(spark, warehouse):
    overrides = {"token_address": TOKEN.upper()}
    transfers = [
        make_transfer("a", "01 10:00", **overrides),
        make_transfer("b", "01 10:01", **overrides),
    ]
    initial, updated = (
        history(spark, transfers[:n], [make_price("01 10:00", 2.0)]) for n in (1, 2)
    )
    build_enriched(warehouse, initial, leniency=Leniency(any_case=True))
    assert values(build_enriched(warehouse, updated).read()) == {"a": 2.0, "b": 2.0}
    with pytest.raises(SchemaMismatch, match="refresh it in full"):
        build_enriched(warehouse, updated, leniency=STRICT)
    rebuilt_table = build_enriched(
        warehouse, updated, full_refresh=True, leniency=STRICT
    )
    assert values(rebuilt_table.read()) == {"a": None, "b": None}


def test_single_row_upsert_does_not_rewrite_entire_day(spark, warehouse):
    transfers = [
        make_transfer("morning", "01 03:00"),
        make_transfer("a", "01 20:00"),
        make_transfer("b", "01 21:00"),
    ]
    table = build_enriched(warehouse, history(spark, transfers))
    morning_file, evening_file = sorted(table.read().inputFiles())
    build_enriched(warehouse, history(spark, [make_transfer("a", "02 10:00")]))
    assert morning_file in table.read().inputFiles()
    assert [f"file://{path}" for path in table.unused_folders()] == [evening_file]
    days = {
        tx_hash: ts.day
        for tx_hash, ts in values(table.read(), "block_timestamp").items()
    }
    assert days == {"morning": 1, "a": 2, "b": 1}


def test_null_key_fails_run_and_leaves_table_unchanged(spark, warehouse):
    table = build_enriched(warehouse, history(spark, [make_transfer("a", "01 10:00")]))
    with pytest.raises(DataTestFailure):
        build_enriched(warehouse, history(spark, [make_transfer(None, "02 10:00")]))
    assert list(values(table.read())) == ["a"]


def test_files_have_disjoint_time_ranges_and_are_pruned_by_date(
    sliced_finely, warehouse, data_dirs, tmp_path
):
    table = build_enriched(warehouse, History.read(sliced_finely, data_dirs["sf0.01"]))
    by_file = table.read().groupBy(input_file_name())
    ranges = (
        by_file.agg(F.min("block_timestamp"), F.max("block_timestamp"))
        .dropna()
        .collect()
    )
    ranges.sort(key=lambda row: row[1:])
    assert len(ranges) > 14
    assert all(earlier[2] <= later[1] for earlier, later in zip(ranges, ranges[1:]))

    days = DayRange(date(2025, 3, 4), date(2025, 3, 5))
    assert all(
        "03-04" in file or "03-05" in file for file in table.read(days).inputFiles()
    )
    export_days(table, days, str(tmp_path / "extract"))
    files = sorted((tmp_path / "extract").glob("*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    sort_keys = [(row["block_timestamp"], -row["event_index"]) for row in rows]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_dashboard_range_ends_at_midnight_unless_whole_end_day_is_set(spark, warehouse):
    transfers = [
        make_transfer("a", "01 22:10"),
        make_transfer("a", "01 22:20", event_index=1),
    ]
    transfers += [
        make_transfer("midnight", "02 00:00"),
        make_transfer("after", "02 00:00:01"),
    ]
    table = build_enriched(
        warehouse, history(spark, transfers, [make_price("01 22:00", 3.0)])
    )
    start_date = date(2025, 3, 1)
    end_date = date(2025, 3, 2)
    first_day_rows = [(at("01 22:00"), 6.0, 1), (at("01 23:00"), 0.0, 0)]
    for whole_end_day, count in [(False, 1), (True, 2)]:
        metrics_df = dashboard_metrics(table, start_date, end_date, whole_end_day)
        assert_same_rows(
            metrics_df.collect(), [*first_day_rows, (at("02 00:00"), 0.0, count)]
        )
    assert dashboard_metrics(table, date(2024, 1, 1), date(2024, 1, 2)).count() == 0


def test_rollup_refresh_moves_event_to_earlier_hour_and_applies_late_price(
    spark, warehouse
):
    transfers = [make_transfer("a", "01 12:00"), make_transfer("b", "01 08:00")]
    set_up_warehouse(warehouse, history(spark, transfers))
    rollup = refresh_rollup(warehouse)
    assert sorted(row.hour.hour for row in rollup.read().collect()) == [8, 12]

    late_data = history(
        spark,
        [make_transfer("a", "01 10:00")],
        [make_price("01 08:30", 5.0, inserted_at=None)],
    )
    load_transfers(warehouse, late_data.transfers, part=2)
    load_prices(warehouse, late_data.prices, part=2)
    refresh_rollup(warehouse)
    expected = [
        ("ethereum", at("01 08:00"), 1, 1, 5.0),
        ("ethereum", at("01 10:00"), 1, 1, 0.0),
    ]
    assert_same_rows(rollup.read().collect(), expected)
    version = rollup.version
    assert refresh_rollup(warehouse).version == version


def test_rollup_refresh_recovers_from_partial_failure(spark, warehouse, monkeypatch):
    earlier_duplicate = make_transfer("a", "01 10:00", inserted_at=at("03 00:00"))
    set_up_warehouse(warehouse, history(spark, [make_transfer("a", "01 12:00")]))
    original_publish = Folder.publish_text

    def fail_on_events_publish(folder, name, text):
        if "hourly_rollup_events" in folder.path:
            raise OSError("made-up crash")
        original_publish(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "publish_text", fail_on_events_publish)
        refresh_rollup(warehouse)
    load_transfers(
        warehouse, make_df(spark, "token_transfers", [earlier_duplicate]), part=2
    )
    assert refresh_rollup(warehouse).read().select("hour").collect() == [
        (at("01 10:00"),)
    ]
