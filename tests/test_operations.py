"""Tests for scheduled runs, user-supplied CSV files and the catalogue. All data is synthetic."""

import json
from functools import partial

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import (
    TOKEN,
    at,
    make_df,
    history,
    make_log_message,
    make_price,
    make_transfer,
)
from transfermart.cli import main
from transfermart.plans.documentation import write_catalogue
from transfermart.plans.enrichment import build_enriched
from transfermart.plans.ingest import ingest_messages
from transfermart.plans.monitoring import FIRST_DELIVERIES, Alert, refresh_ingest_health
from transfermart.plans.schedule import scheduled_run
from transfermart.plans.setup import set_up_warehouse
from transfermart.sources.tables import read_source
from transfermart.sources.text_files import read_numbered_lines
from transfermart.sql_specs import load_sql_spec
from transfermart.storage.table import Table


def test_failed_stage_is_logged_and_next_run_catches_up(spark, warehouse):
    body = json.dumps({TOKEN: {"usd": 2, "last_updated_at": 1_740_823_200}})
    responses = make_df(
        spark, "price_responses", [(1, at("01 10:00"), "ethereum", TOKEN, 200, body)]
    )
    payloads = [make_log_message(), make_log_message(), "{cut"]
    messages = make_df(
        spark, "log_messages", [(n, at("01 10:30"), x) for n, x in enumerate(payloads)]
    )
    run = partial(scheduled_run, warehouse, responses, messages)

    def failing_model(*_):
        raise OSError("made-up failure")

    set_up_warehouse(warehouse, history(spark, []))
    with pytest.raises(Alert, match="run 1: enrich: OSError: made-up failure"):
        run(model=failing_model)
    with pytest.raises(Alert, match="run 2: prices: nothing was written"):
        run()
    run_log = warehouse.read("run_log").collect()
    assert all((row.alert is None) == (row.status == "ok") for row in run_log)
    assert_same_rows(
        [row[:-1] for row in run_log],
        [
            (1, "prices", "ok", 1, 1, 1),
            (1, "transfers", "ok", 3, 2, 2),
            (1, "enrich", "failed", None, None, 0),
            (2, "prices", "silent", 0, 0, 1),
            (2, "transfers", "silent", 0, 0, 2),
            (2, "enrich", "ok", 2, 1, 1),
        ],
    )
    assert warehouse.read("enriched_transfers").first().amount_usd == 2.0


def test_line_numbers_are_consecutive_across_file_splits(
    sliced_finely, scratch, tmp_path
):
    sliced_finely.conf.set("spark.sql.files.maxPartitionBytes", "700")
    for name, count in (("a.csv", 1000), ("b.csv", 3), ("empty.csv", 0)):
        (tmp_path / name).write_text(
            "".join(f"{index + 1}\r\n" for index in range(count))
        )
    lines = read_numbered_lines(sliced_finely, str(tmp_path), scratch).collect()
    assert len(lines) == 1003 and all(str(row.line_number) == row.line for row in lines)


def test_csv_load_is_idempotent_and_keeps_last_line_per_key(spark, warehouse, tmp_path):
    unknown_token_transfer = make_transfer("a", "01 10:00", token_address="0xAB")
    sources = history(spark, [unknown_token_transfer], [make_price("01 10:00", 9.0)])
    set_up_warehouse(warehouse, sources)
    build_enriched(warehouse, sources)
    token_line = 'new,new,"New, Coin",ethereum,0xab,{},north\n'
    price_line = "ethereum,0xab,{},{}\n"
    (tmp_path / "tokens.csv").write_text(
        "id,symbol\n" + token_line.format(18) + token_line.format(1)
    )
    (tmp_path / "prices").mkdir()
    for name, usd in (("2.csv", 3), ("1.csv", 7)):
        (tmp_path / "prices" / name).write_text(price_line.format(at("01 10:00"), usd))

    command = f"load-csv --warehouse {warehouse.root} --full-refresh --any-case"
    command += (
        f" --token-files {tmp_path}/tokens.csv --price-files {tmp_path}/prices --output"
    )
    for attempt, priced_count, usd in ((1, 0, 0.0), (2, 1, 30.0)):
        assert (
            main([*command.split(), f"{tmp_path}/gain{attempt}"], spark.newSession())
            == 0
        )
        coverage = spark.read.parquet(f"{tmp_path}/gain{attempt}").collect()
        assert coverage == [
            ("ethereum", "0xab", 1, priced_count, 1, priced_count, 1, usd, 30.0)
        ]
    assert warehouse.read("token_prices").count() == 2
    assert [row[1:] for row in warehouse.read("invalid_file_lines").collect()] == [
        (1, "id,symbol")
    ]


def test_catalogue_describes_every_relation_after_full_refresh(spark, warehouse):
    sources = history(spark, [make_transfer("a", "01 10:00")])
    set_up_warehouse(warehouse, sources)
    build_enriched(warehouse, sources, full_refresh=True)
    entries = write_catalogue(warehouse).read().collect()
    assert len({entry.relation_description for entry in entries}) == 6
    assert all(entry.description for entry in entries)


def test_health_check_passes_while_messages_arrive_and_fails_on_gaps(
    spark, warehouse, tmp_path
):
    rows = [
        (n, at(time), make_log_message())
        for n, time in enumerate(["01 08:10", "01 10:45"])
    ]
    ingest_messages(warehouse, make_df(spark, "log_messages", rows))
    command = [
        "record-health",
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--alert-since",
    ]
    times = ("01 09:00", "01 10:00", "01 10:30", "01 11:00")
    assert [main([*command, at(time).isoformat()], spark) for time in times] == [
        1,
        0,
        0,
        1,
    ]


@pytest.mark.parametrize("data", ["odd", "sf0.001"])
def test_incremental_health_matches_full_recompute_in_any_order(
    spark, warehouse, data_dirs, data
):
    messages = read_source(spark, data_dirs[data], "log_messages")
    assert refresh_ingest_health(warehouse).read().isEmpty()
    for bucket in range(2):
        ingest_messages(
            warehouse, messages.filter(f"pmod(xxhash64(message_id), 2) = {bucket}")
        )
        health_table = refresh_ingest_health(warehouse)
    assert_matches_sql(
        health_table.read(), data_dirs[data], load_sql_spec("ingest_health_hourly")
    )
    assert health_table.version == refresh_ingest_health(warehouse).version


def test_late_first_delivery_recomputes_two_hours_even_after_failure(
    spark, warehouse, monkeypatch
):
    def ingest_rows(*rows: tuple[int, str, str]) -> None:
        messages = [
            (n, at(time), make_log_message(transactionHash=tx_hash))
            for n, time, tx_hash in rows
        ]
        ingest_messages(warehouse, make_df(spark, "log_messages", messages))

    def fail_write(*_, **__):
        raise OSError("made-up failure")

    def read_hours_spy(table: Table, hours: set):
        scanned_hours.update(hours)
        return original_read_hours(table, hours)

    ingest_rows((1, "01 10:10", "a"), (2, "01 11:10", "b"), (3, "01 11:20", "a"))
    refresh_ingest_health(warehouse)
    ingest_rows((4, "01 08:59", "a"))
    scanned_hours = set()
    original_read_hours = Table.read_hours
    monkeypatch.setattr(Table, "read_hours", read_hours_spy)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(Table, "replace_matching", fail_write)
        refresh_ingest_health(warehouse)
    assert_same_rows(
        refresh_ingest_health(warehouse).read().collect(),
        [
            (at("01 08:00"), 1, 1, 0, "ok"),
            (at("01 09:00"), 0, 0, 0, "silent"),
            (at("01 10:00"), 1, 1, 1, "ok"),
            (at("01 11:00"), 2, 2, 1, "ok"),
        ],
    )
    assert scanned_hours == {at("01 08:00"), at("01 10:00")}
    first_deliveries = warehouse.table(FIRST_DELIVERIES).read().collect()
    assert_same_rows(
        first_deliveries, [("a", 0, at("01 08:00")), ("b", 0, at("01 11:00"))]
    )
