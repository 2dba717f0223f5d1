"""Test that the audits detect injected data quality issues."""

from dataclasses import replace
from datetime import date

from tests.comparing import assert_same_rows
from tests.rows import make_asset, at, make_df, history, make_price, make_transfer
from transfermart.analytics.upkeep import (
    check_token_decimals,
    build_price_backfill_requests,
)
from transfermart.plans.drift import drift_from_rebuild
from transfermart.plans.enrichment import enrich


def test_flags_six_decimal_token_declared_as_eighteen(spark):
    declared_decimals = {"0xa": 6, "0xb": 6, "0xc": 18}
    transfers = [
        make_transfer(
            token, "01 10:00", event_index=n, token_address=token, raw_amount=n * 1e8
        )
        for token in declared_decimals
        for n in range(1, 6)
    ]
    source_history = history(
        spark,
        transfers,
        [make_price("01 10:00", 1.0, token_address=t) for t in declared_decimals],
    )
    metadata = [
        make_asset(token_address=token, decimals=decimals)
        for token, decimals in declared_decimals.items()
    ]
    audit_df = check_token_decimals(
        replace(source_history, metadata=make_df(spark, "asset_metadata", metadata))
    )
    assert audit_df.filter("suspect").select("token_address", "shift").collect() == [
        ("0xc", -12)
    ]


def test_backfill_requests_split_only_at_priced_hours(spark):
    transfers = [
        make_transfer(hour, f"01 {hour}:30") for hour in ("01", "05", "06", "08")
    ]
    source_history = history(
        spark, transfers, [make_price("01 03:00", None), make_price("01 06:00", 1.0)]
    )
    assert_same_rows(
        build_price_backfill_requests(source_history)
        .select("first_hour", "last_hour", "event_count")
        .collect(),
        [(at("01 01:00"), at("01 05:00"), 2), (at("01 08:00"), at("01 08:00"), 1)],
    )


def test_classifies_each_drift_type(spark):
    unchanged = make_transfer("same", "01 08:00")
    unpriced = make_transfer("unpriced", "01 10:00")
    stored = [
        unchanged,
        unpriced,
        make_transfer("gone", "01 08:00"),
        make_transfer("twice", "02 08:00"),
    ]
    current = [
        unchanged,
        unpriced,
        make_transfer("late", "01 08:00"),
        make_transfer("twice", "01 08:00"),
    ]
    drift_df = drift_from_rebuild(
        enrich(history(spark, stored)),
        history(spark, current, [make_price("01 10:00", 2.0)]),
    )
    expected_usd = {"missing": 0.0, "surplus": 0.0, "other_copy": 0.0, "revalued": 2.0}
    expected = [
        ("ethereum", date(2025, 3, 1), drift_type, 1, 0.0, usd)
        for drift_type, usd in expected_usd.items()
    ]
    assert_same_rows(drift_df.collect(), expected)
