"""Compare each query that has a SQL spec against the result of that spec."""

import pytest

from tests.comparing import assert_matches_sql
from transfermart.catalog import get_all_queries
from transfermart.sql_specs import list_sql_specs, load_sql_spec

CASES = [
    (name, dataset)
    for dataset in ("odd", "sf0.01", "empty")
    for name in list_sql_specs()
]


@pytest.fixture(scope="module")
def comparisons(spark, data_dirs, run_ahead):
    queries = get_all_queries()

    def compare_to_spec(name: str, dataset: str) -> int:
        result_df = queries[name](spark.newSession(), data_dirs[dataset])
        return assert_matches_sql(result_df, data_dirs[dataset], load_sql_spec(name))

    return run_ahead(compare_to_spec)


def test_every_sql_spec_has_a_registered_query():
    assert set(list_sql_specs()) <= set(get_all_queries())
