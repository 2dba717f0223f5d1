"""Tests that the models avoid data leakage and detect patterns injected into synthetic data."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, desc, when

from tests.comparing import assert_same_rows
from tests.rows import TOKEN, make_asset, at, make_df, make_price, make_transfer
from transfermart.analytics.sketches import (
    estimate_active_addresses,
    store_address_sketches,
)
from transfermart.learning import address_kinds
from transfermart.learning.forecast import backtest
from transfermart.learning.suspicion import score_transfers
from transfermart.models.history import History
from transfermart.sources.tables import read_source


def test_held_out_labels_affect_metrics_but_not_predictions(
    spark, warehouse, data_dirs, scratch
):
    transfers = read_source(spark, data_dirs["sf0.01"], "token_transfers")
    labels = read_source(spark, data_dirs["sf0.01"], "address_labels")
    features = scratch.pin(address_kinds.build_address_features(transfers))
    opposite_kind = when(col("kind") == "eoa", "dapp").when(
        col("kind") == "dapp", "eoa"
    )
    is_held_out = col("address").rlike("[0-3]$")
    flipped_labels = labels.withColumn(
        "kind", when(is_held_out, opposite_kind).otherwise(col("kind"))
    )

    baseline = address_kinds.train(warehouse, features, labels)
    address_kinds.train(warehouse, features, flipped_labels)
    reloaded = address_kinds.load_latest_model(warehouse)
    scores = [
        address_kinds.classify(model, features).collect()
        for model in (baseline, reloaded)
    ]
    assert_same_rows(*scores)
    first_run, second_run = (
        warehouse.read(address_kinds.MODELS.name).orderBy("trained_at").collect()
    )
    assert first_run.held_out_auc > 0.7
    assert first_run.held_out_auc + second_run.held_out_auc == pytest.approx(1)


def test_forecast_captures_seasonality_and_ignores_outage_and_future_data(spark):
    rng = Random(2)
    hourly_counts = [30 if 8 <= hour < 20 else 4 for hour in range(24)]
    events = [
        ("ethereum", f"{day}-{hour}-{index}", at(f"{day:02d} {hour:02d}:30"))
        for day in range(1, 15)
        for hour in range(24)
        for index in range(
            0 if (day, hour) == (4, 12) else hourly_counts[hour] + rng.randint(-3, 3)
        )
    ]
    schema = "blockchain string, transaction_hash string, block_timestamp timestamp_ntz"
    events = make_df(spark, schema, events)
    forecasts = backtest(events).select("hour", "forecast").collect()
    assert all(
        abs(forecast - hourly_counts[hour.hour]) < 4 for hour, forecast in forecasts
    )
    past_only_df = backtest(events.filter("day(block_timestamp) < 13")).select(
        "hour", "forecast"
    )
    assert_same_rows(past_only_df.collect(), forecasts)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = Random(4)
    other_token = "0x" + "b" * 40

    def sample_transfer(tx_hash, sender, scale, **overrides):
        time = f"01 {rng.randrange(8, 16):02d}:00"
        defaults = make_transfer(
            tx_hash, time, from_address=sender, raw_amount=scale * rng.uniform(1, 3)
        )
        return {**defaults, **overrides}

    sender_profiles = [("0xsmall", 1e2), ("0xlarge", 1e7), ("0xmedium", 1e5)]
    transfers = [
        sample_transfer(f"usual {n}", *sender_profiles[n % 3]) for n in range(900)
    ]
    transfers += [
        sample_transfer(f"other {n}", "0xfan", 1e2, token_address=other_token)
        for n in range(100)
    ]
    transfers += [
        sample_transfer("size_for_token", "0xstranger", 1e30),
        sample_transfer("size_for_sender", "0xsmall", 1e6),
        sample_transfer("token_for_sender", "0xfan", 1e2),
        sample_transfer(
            "time_for_sender", "0xmedium", 1e5, block_timestamp=at("01 03:00")
        ),
        *(
            make_transfer("burst_for_sender", "01 09:00", event_index=n)
            for n in range(30)
        ),
    ]
    hours = (f"01 {hour:02d}:00" for hour in range(24))
    prices = [
        make_price(hour, 1.0, token_address=token)
        for hour in hours
        for token in (TOKEN, other_token)
    ]
    history = History(
        make_df(spark, "token_transfers", transfers),
        make_df(spark, "token_prices", prices),
        make_df(
            spark,
            "asset_metadata",
            [make_asset(), make_asset(token_address=other_token)],
        ),
    )
    ranked_df = score_transfers(history.valued_events("from_address")).orderBy(
        desc("score")
    )
    assert all(row.transaction_hash == row.main_reason for row in ranked_df.take(34))


def test_stored_sketches_estimate_distinct_addresses_for_date_range(spark, warehouse):
    start = date(2025, 3, 1)
    events = [
        make_transfer(
            "a", f"{day + 1:02d} 10:00", from_address=f"0x{n}", to_address=f"0x{n + 1}"
        )
        for day in range(5)
        for n in range(1000 * day, 1000 * day + 3000)
    ]
    sketches_df = store_address_sketches(
        warehouse, make_df(spark, "token_transfers", events)
    ).read()
    estimate_df = estimate_active_addresses(
        sketches_df, start + timedelta(1), start + timedelta(3)
    )
    assert estimate_df.first().address_estimate == pytest.approx(5001, rel=0.05)
