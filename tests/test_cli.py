"""End-to-end tests for the CLI, invoked as a scheduler would invoke it."""

import pytest

from tests.comparing import assert_matches_sql
from transfermart.cli import main
from transfermart.models.tables import ENRICHED
from transfermart.sources.tables import read_source
from transfermart.sql_specs import load_sql_spec


@pytest.fixture
def run(spark, warehouse, data_dirs, tmp_path):
    session = spark.newSession()
    paths = {"source": data_dirs["odd"], "warehouse": warehouse.root, "tmp": tmp_path}
    return lambda command, *extra_args: main(
        [*command.format(**paths).split(), *extra_args], session
    )


def test_individual_stages_match_full_pipeline(run, spark, data_dirs, tmp_path, capsys):
    for command in (
        "set-up --source {source}",
        "enrich --full-refresh",
        "ingest-messages --source {source}",
        "ingest-prices --source {source} --until 2025-03-18T00:00",
        "ingest-prices --source {source}",
        "enrich --lookback-hours 0",
        "compact enriched_transfers --start 2025-03-14",
        "check-enriched",
        "hourly --start 2025-01-01 --output {tmp}/hourly",
    ):
        assert run(command + " --warehouse {warehouse}") == 0
    metrics_df = spark.read.parquet(str(tmp_path / "hourly"))
    assert_matches_sql(
        metrics_df, data_dirs["odd"], load_sql_spec("raw_feeds_to_dashboard")
    )

    statement = "SELECT count(*) > 0 AS found FROM transfer_view JOIN price_view USING (blockchain)"
    assert run("sql --warehouse {warehouse}", statement) == 0
    assert "|true |" in capsys.readouterr().out
    assert run("sql --warehouse {warehouse}", "DESCRIBE enriched_transfers") == 0
    assert "Base units moved" in capsys.readouterr().out


def test_maintenance_commands_succeed_on_shared_warehouse(run, warehouse):
    for command in (
        "set-up --source {source}",
        "load-metadata --source {source}",
        "enrich",
        "refresh-rollup",
        "load-price-history --source {source}",
        "recover-lost --source {source}",
        "repair-prices --start 2025-03-04 --end 2025-03-06",
        "remove-orphans --source {source}",
        "check-sources",
        "check-drift",
        "write-catalogue",
        "unused-folders enriched_transfers",
        "record-health --source {source}",
        "export --start 2025-03-04 --end 2025-03-06 --output {tmp}/extract",
    ):
        assert run(command + " --warehouse {warehouse}") == 0
    assert {"hourly_rollup", "ingest_health", "source_test_failures"} < {
        *warehouse.table_names()
    }


def test_failed_data_test_exits_nonzero(run, warehouse):
    run("enrich --source {source} --warehouse {warehouse}")
    table = warehouse.table(ENRICHED)
    table.append(table.read().limit(1))
    assert run("check-enriched --source {source} --warehouse {warehouse}") == 1


def test_add_token_upserts_metadata_and_lists_token_for_polling(run, warehouse, capsys):
    for decimals in (18, 6):
        entry = f"gold gld Gold ethereum 0xAB {decimals} north"
        assert run("add-token --warehouse {warehouse} --entry " + entry) == 0
    assert warehouse.read("asset_metadata").select("decimals").collect() == [(6,)]
    assert run("list-tokens --warehouse {warehouse}") == 0
    assert "0xab" in capsys.readouterr().out


def test_ingest_prices_accepts_json_lines(run, spark, warehouse, data_dirs, tmp_path):
    responses_df = read_source(spark, data_dirs["odd"], "price_responses")
    writer = responses_df.write.option(
        "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
    )
    writer.json(str(tmp_path / "price_responses.json"))
    assert (
        run("--format json ingest-prices --source {tmp} --warehouse {warehouse}") == 0
    )
    prices_df = warehouse.read("token_prices").drop("response_id")
    assert_matches_sql(
        prices_df, data_dirs["odd"], load_sql_spec("hourly_price_ingest")
    )


def test_stage_or_hour_without_data_exits_nonzero(run, warehouse, data_dirs):
    assert (
        run(
            "scheduled-run --source {source} --warehouse {warehouse} --until 2025-03-17"
        )
        == 1
    )
    assert run("record-health --warehouse {warehouse} --alert-since 2025-03-14") == 1
    # The feed ends in March, so every later hour has no messages.
    assert run("record-health --warehouse {warehouse} --alert-since 2025-04-01") == 1
    health_df = warehouse.read("ingest_health")
    assert_matches_sql(
        health_df, data_dirs["odd"], load_sql_spec("ingest_health_hourly")
    )


def test_missing_table_exits_nonzero(run):
    assert run("check-drift --warehouse {warehouse}") == 1


def test_stream_accepts_input_output_and_checkpoint_paths(
    run, spark, warehouse, data_dirs, tmp_path
):
    read_source(spark, data_dirs["odd"], "log_messages").write.parquet(
        str(tmp_path / "inbox")
    )
    for _ in range(2):
        run(
            "stream ingest --input {tmp}/inbox --warehouse {warehouse} --progress {tmp}/progress"
        )
    rejected_df = warehouse.read("rejected_messages")
    assert_matches_sql(
        rejected_df, data_dirs["odd"], load_sql_spec("message_quarantine")
    )


def test_queries_are_run_by_name(run, capsys):
    assert run("query staged_file_inventory --source {source}") == 0
    assert "is_newest" in capsys.readouterr().out
    assert run("queries") == 0
    assert "daily_token_volume: Daily" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="choose from: .*daily_token_volume"):
        run("query nonsense --source {source}")
