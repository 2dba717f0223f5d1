"""Tests for streaming job behaviour across micro-batches."""

from itertools import count
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    TOKEN,
    make_asset,
    at,
    make_df,
    history,
    make_log_message,
    make_price,
    make_transfer,
)
from transfermart.models.tables import PRICES
from transfermart.models.valuation import LENIENT
from transfermart.plans.enrichment import build_enriched
from transfermart.plans.setup import load_prices
from transfermart.sources.log_messages import stream_message_lines
from transfermart.sources.tables import stream_source
from transfermart.storage import table as stored_tables
from transfermart.streaming.dedup import start_transfer_dedup
from transfermart.streaming.enrichment import start_enriched_upsert, start_price_wait
from transfermart.streaming.ingest import start_transfer_ingest
from transfermart.streaming.retraction import start_log_retraction
from transfermart.streaming.sessions import start_sender_sessions


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that appends a batch to each source and runs a job until it catches up."""

    def run(start_query, batches: dict[str, list[dict]], **kwargs):
        for table, rows in batches.items():
            make_df(spark, table, rows).write.mode("append").parquet(
                str(tmp_path / table)
            )
        streams = [
            stream_source(spark, str(tmp_path / table), table) for table in batches
        ]
        start_query(
            *streams, warehouse, str(tmp_path / "progress"), **kwargs
        ).awaitTermination()

    return run


def test_dedup_drops_duplicates_and_excludes_late_rows_from_state(deliver, warehouse):
    first = make_transfer("a", "01 10:00")
    late = make_transfer("b", "01 10:00", inserted_at=at("02 10:01"))
    deliver(start_transfer_dedup, {"token_transfers": [first, late, late]})
    deliver(
        start_transfer_dedup,
        {"token_transfers": [first, make_transfer("b", "09 10:00")]},
    )
    deduplicated = warehouse.read("unique_transfers").select(
        "transaction_hash", "block_timestamp"
    )
    assert_same_rows(
        deduplicated.collect(), [("a", at("01 10:00")), ("b", at("09 10:00"))]
    )
    assert warehouse.read("late_transfers").count() == 2


def test_dedup_detects_duplicates_regardless_of_delay(deliver, warehouse):
    for batch in (["a 01", "a 02"], ["a 03", "b 20"], ["c 21"], ["a 22", "b 22"]):
        rows = [
            make_transfer(tx_hash, f"{day} 10:00")
            for tx_hash, day in map(str.split, batch)
        ]
        deliver(start_transfer_dedup, {"token_transfers": rows})
    deduplicated = warehouse.read("unique_transfers").collect()
    assert_same_rows(
        [(row.transaction_hash, row.inserted_at.day) for row in deduplicated],
        [("a", 1), ("b", 20), ("c", 21)],
    )


@pytest.fixture
def enrich_live(spark, deliver, warehouse):
    """Return a function that streams a batch of transfers into the enriched table."""
    readers = {
        "prices": lambda: make_df(spark, "token_prices", [make_price("01 10:00", 2.0)]),
        "metadata": lambda: make_df(spark, "asset_metadata", [make_asset()]),
    }
    return lambda *rows: deliver(
        start_enriched_upsert, {"token_transfers": list(rows)}, **readers
    )


def test_only_earlier_duplicate_replaces_enriched_row(enrich_live, warehouse):
    for time, expected in [(None, None), ("01 10:30", 2.0), ("02 10:30", 2.0)]:
        enrich_live(make_transfer("a", time))
        assert warehouse.read("enriched_transfers").select("amount_usd").collect() == [
            (expected,)
        ]


def test_batch_of_new_keys_and_later_duplicates_reads_no_existing_files(
    enrich_live, warehouse
):
    enrich_live(make_transfer("a", "01 10:30"))
    # Corrupt the existing file so that any attempt to read it fails.
    (file,) = warehouse.read("enriched_transfers").inputFiles()
    Path(file.removeprefix("file://")).write_bytes(b"not parquet")
    enrich_live(make_transfer("b", "01 10:40"), make_transfer("a", "03 10:30"))
    inserted = warehouse.open("enriched_transfers").read_since(1)
    assert inserted.select("transaction_hash").collect() == [("b",)]


def test_stream_upserts_into_table_from_lenient_batch_build(
    spark, enrich_live, warehouse
):
    initial_rows = [
        make_transfer("stays", "01 09:00"),
        make_transfer("yields", "05 09:00"),
    ]
    table = build_enriched(warehouse, history(spark, initial_rows), leniency=LENIENT)
    upper = {"token_address": TOKEN.upper()}
    enrich_live(
        make_transfer("stays", "01 10:30", **upper),
        make_transfer("yields", "01 10:30", **upper),
    )
    stored = table.read().select("transaction_hash", "amount", "amount_usd")
    assert_same_rows(stored.collect(), [("stays", 1.0, None), ("yields", 1.0, 2.0)])


def test_small_batches_are_compacted(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "WRITES_PER_MERGE", 3)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(7):
        (input_dir / f"{i}.jsonl").write_text(f"{make_log_message()}\n" * 2)
    messages = stream_message_lines(spark, str(input_dir), max_files=1)
    start_transfer_ingest(
        messages, warehouse, str(tmp_path / "progress")
    ).awaitTermination()
    raw = warehouse.read("token_transfers")
    assert len(raw.inputFiles()) <= 5
    assert raw.count() == raw.select("message_id").distinct().count() == 14


def test_running_stream_uses_prices_loaded_after_start(spark, warehouse, tmp_path):
    prices = warehouse.table(PRICES)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = start_enriched_upsert(
        stream_source(spark, str(input_dir), "token_transfers"),
        warehouse,
        str(tmp_path / "progress"),
        prices=prices.scan,
        metadata=lambda: make_df(spark, "asset_metadata", [make_asset()]),
        interval="1 second",
    )
    try:
        load_prices(
            warehouse, make_df(spark, "token_prices", [make_price("01 10:00", 2.0)])
        )
        batch_df = make_df(
            spark, "token_transfers", [make_transfer("a", "01 10:30")]
        ).coalesce(1)
        batch_df.write.parquet(str(input_dir / "first"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.read("enriched_transfers").select("amount_usd").collect() == [
        (2.0,)
    ]


def test_max_files_splits_backlog_into_small_batches(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for i in range(3):
        (input_dir / f"{i}.jsonl").write_text(make_log_message())
    messages = stream_message_lines(spark, str(input_dir), max_files=2)
    start_transfer_ingest(
        messages, warehouse, str(tmp_path / "progress")
    ).awaitTermination()
    raw = warehouse.open("token_transfers")
    assert (raw.version, raw.read().count()) == (2, 3)


def test_transfer_is_emitted_once_price_watermark_passes_deadline(
    spark, deliver, warehouse
):
    metadata = make_df(spark, "asset_metadata", [make_asset()])

    def run_and_get_prices(transfers, prices):
        batches = {"token_transfers": transfers, "token_prices": prices}
        deliver(start_price_wait, batches, metadata=lambda: metadata)
        return [
            row.usd_price
            for row in warehouse.read("transfers_after_price_wait").collect()
        ]

    deadline = at("01 12:00")
    first = make_price("01 10:10", 1.0, inserted_at=deadline)
    assert run_and_get_prices([make_transfer("a", "01 10:00")], [first]) == []
    on_time_price = make_price("01 10:20", 2.0, inserted_at=deadline)
    late_price = make_price("01 10:30", 3.0, inserted_at=at("01 12:00:01"))
    assert run_and_get_prices([], [on_time_price, late_price]) == [2.0]
    assert (
        run_and_get_prices([make_transfer("b", "01 10:00")], []) == [2.0] * 2
    ), "the clock is remembered"
    assert warehouse.read("transfers_awaiting_price").count() == 0


def test_late_event_merges_two_sessions_across_midnight(deliver, warehouse):
    initial_rows = [
        make_transfer("a", "01 23:30"),
        make_transfer("a", "02 00:30", event_index=1),
    ]
    deliver(start_sender_sessions, {"token_transfers": initial_rows})
    assert warehouse.read("sender_sessions").count() == 2
    late_event = make_transfer("b", "02 00:00", inserted_at=at("09 00:00"))
    deliver(start_sender_sessions, {"token_transfers": [late_event]})
    merged_session = ("ethereum", "0xsender", at("01 23:30"), at("02 00:30"), 3, 2)
    assert warehouse.read("sender_sessions").collect() == [merged_session]


def test_retracted_log_is_superseded_and_never_restored(deliver, warehouse):
    message_ids = count()

    def run_and_get_blocks(*payloads):
        messages = [
            (n, at(f"{10 + n} 10:00"), payload)
            for payload, n in zip(payloads, message_ids)
        ]
        deliver(start_log_retraction, {"log_messages": messages})
        return [row.block_hash for row in warehouse.read("live_transfers").collect()]

    assert run_and_get_blocks(
        make_log_message(blockHash="x"), make_log_message(blockHash="y")
    ) == ["x"]
    assert run_and_get_blocks(make_log_message(blockHash="x", removed=True)) == ["y"]
    assert (
        run_and_get_blocks(
            make_log_message(blockHash="y", removed=True),
            make_log_message(blockHash="x"),
        )
        == []
    )


def test_running_ingest_parses_text_lines_and_filters_by_contract(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    messages = stream_message_lines(spark, str(input_dir))
    query = start_transfer_ingest(
        messages,
        warehouse,
        str(tmp_path / "progress"),
        "1 second",
        contracts=[TOKEN.upper()],
    )
    files = [
        [make_log_message(), "{cut"],
        [make_log_message(address="0xb"), make_log_message()],
    ]
    try:
        for i, lines in enumerate(files):
            (tmp_path / "draft").write_text("\n".join(lines))
            (tmp_path / "draft").rename(input_dir / f"{i}.jsonl")
            query.processAllAvailable()
    finally:
        query.stop()
    assert (
        warehouse.read("token_transfers").select("raw_amount").collect()
        == [(100.0,)] * 2
    )
    rejects = warehouse.read("rejected_messages").select("reason", "message")
    assert rejects.collect() == [("bad_json", "{cut")]
