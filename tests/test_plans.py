"""Test query plan properties needed at scale: scan pruning, partial aggregation, skew handling."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5, spark_partition_id, when

from transfermart.analytics import volume
from transfermart.catalog import get_all_queries
from transfermart.models.history import History
from transfermart.operators.joins import lookup
from transfermart.plans.enrichment import build_enriched, enrich
from transfermart.plans.setup import set_up_warehouse
from transfermart.sources.log_messages import accepted_transfers, judge_messages
from transfermart.sources.tables import read_source

REPORTS = [
    name
    for name, query in get_all_queries().items()
    if ".analytics." in query.__module__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def reports(spark, data_dirs, run_ahead):
    return run_ahead(
        lambda name: get_all_queries()[name](spark.newSession(), data_dirs["odd"])
    )


@pytest.mark.parametrize("case", [(name,) for name in REPORTS], ids="".join)
def test_report_avoids_cross_joins_and_python_udfs(case, reports, plan_of):
    plan = plan_of(reports[case].result(), "simple")
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


def test_skewed_join_key_is_split_across_tasks(sliced_finely):
    for name, value in {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "adaptive.advisoryPartitionSizeInBytes": "10k",
        "shuffle.partitions": "100",
    }.items():
        sliced_finely.conf.set(f"spark.sql.{name}", value)
    num_rows, row_id = 90_000, col("id")
    key = when(row_id % 3 == 0, 0).otherwise(row_id).alias("key")
    facts_df = sliced_finely.range(0, num_rows, numPartitions=20).select(
        key, md5(F.bin(row_id))
    )
    # A plain join cannot mitigate skew when the dimension was just aggregated by the join key.
    joined_df = lookup(facts_df, facts_df.groupBy("key").count(), ["key"])
    partition_ids = joined_df.select(
        spark_partition_id().alias("task"), "*"
    ).toPandas()["task"]
    assert (
        len(partition_ids) == num_rows
        and partition_ids.value_counts().max() < num_rows / 20
    )


def test_null_keys_are_spread_across_partitions_without_aqe(sliced_finely):
    sliced_finely.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    facts_df = sliced_finely.range(1300).withColumn("key", when(col("id") == 1, 1))
    joined_df = lookup(
        facts_df, facts_df.groupBy("key").count(), ["key"], scatter_by=["id"]
    )
    result_pdf = joined_df.select(
        spark_partition_id().alias("task"), "count"
    ).toPandas()
    assert (
        result_pdf["count"].count() == 1
        and result_pdf["task"].value_counts().max() < 200
    )


def test_partial_deduplication_and_top_n_run_before_shuffle(spark, data_dirs, plan_of):
    plan = plan_of(volume.largest_daily_transfers(spark, data_dirs["odd"]), "simple")
    assert "partial_min(struct(" in plan and "partial_max(struct(" in plan
    assert re.search("WindowGroupLimit .* Partial", plan)


def test_report_prunes_unused_columns(spark, data_dirs, plan_of):
    plan = plan_of(volume.daily_token_volume(spark, data_dirs["odd"]))
    assert not re.search("from_address|to_address|block_hash|symbol", plan)


def test_watermark_prunes_transfer_and_price_partitions(
    spark, warehouse, data_dirs, plan_of
):
    set_up_warehouse(warehouse, History.read(spark, data_dirs["odd"]))
    plan = plan_of(enrich(History.stored(warehouse).after(datetime(2025, 3, 11, 1))))
    assert (
        len(re.findall(r"PartitionFilters: .*partition_day#\d+ >= 2025-03-11", plan))
        == 2
    )
    assert "GreaterThan(block_timestamp,2025-03-11T01:00)" in plan


def test_merge_lookup_scans_only_key_hash(
    spark, warehouse, data_dirs, plan_of, monkeypatch
):
    history = History.read(spark, data_dirs["odd"])
    captured_dfs = []
    table = build_enriched(warehouse, history)
    monkeypatch.setattr(
        type(history.prices), "collect", lambda df: captured_dfs.append(df) or []
    )
    table.read_around(history.transfers)
    target_read_schema, _ = re.findall("ReadSchema: (.*)", plan_of(*captured_dfs))
    assert target_read_schema == "struct<key_hash:bigint>"


def test_read_hours_pushes_down_timestamp_filters(spark, warehouse, data_dirs, plan_of):
    table = build_enriched(warehouse, History.read(spark, data_dirs["odd"]))
    df = table.read_hours({datetime(2025, 3, 4, hour) for hour in (0, 1, 3)})
    assert re.search(
        r"PushedFilters: .*LessThan\(block_timestamp,2025-03-04T02:00", plan_of(df)
    )
    assert {row.block_timestamp.hour for row in df.collect()} == {0, 1, 3}


def test_filters_do_not_duplicate_json_parsing(spark, data_dirs, plan_of):
    messages_df = read_source(spark, data_dirs["odd"], "log_messages")
    plan = plan_of(accepted_transfers(judge_messages(messages_df)))
    assert (
        plan.count("from_json(") == 2
    ), "the typed parse, and the one for what does not fit"
