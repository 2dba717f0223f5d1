"""Tests that skew-aware queries return the same rows when most keys are treated as hot."""

import pytest

from tests.comparing import assert_same_rows
from transfermart.catalog import get_all_queries

QUERIES = [
    "asof_price_enrichment",
    "duplicate_transfer_keys",
    "late_price_repair",
    "realized_gains_fifo",
    "round_trip_transfers",
]


@pytest.mark.parametrize("name", QUERIES)
def test_hot_key_handling_does_not_change_results(name, spark, data_dirs, request):
    query = get_all_queries()[name]
    expected = query(spark, data_dirs["odd"]).collect()
    actual = query(request.getfixturevalue("sliced_finely"), data_dirs["odd"]).collect()
    assert expected
    assert_same_rows(actual, expected)
