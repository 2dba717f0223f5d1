"""Test the generic operators against brute-force results on data spread over many partitions."""

from collections import Counter
from datetime import date
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    lit,
    spark_partition_id,
    when,
)

from tests.comparing import assert_same_rows
from tests.rows import at, make_df
from transfermart.operators.checks import DataTestFailure, require_primary_key
from transfermart.operators.days import DayRange, fill_missing_hours
from transfermart.operators.joins import lookup, semi_join, anti_join
from transfermart.operators.median import lower_medians, medians
from transfermart.operators.pick import keep_first, keep_last
from transfermart.operators.timeline import Timeline, as_of_join, greatest, least, total


def test_keep_first_and_keep_last_prefer_non_null_values(spark):
    df = make_df(
        spark, "key int, time int", [(1, None), (1, 5), (1, 3), (2, None), (None, 7)]
    )
    assert_same_rows(
        keep_first(df, ["key"], ["time"]).collect(), [(1, 3), (2, None), (None, 7)]
    )
    assert_same_rows(
        keep_last(df, ["key"], ["time"]).collect(), [(1, 5), (2, None), (None, 7)]
    )


def test_null_join_keys_never_match(spark):
    left_df = make_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    right_df = make_df(spark, "key int, name string", [(1, "one"), (None, "none")])
    expected = [(1, "one"), (1, "one"), (2, None), (None, None)]
    assert_same_rows(lookup(left_df, right_df, ["key"]).collect(), expected)
    assert_same_rows(
        semi_join(left_df, right_df.union(right_df), ["key"]).collect(), [(1,), (1,)]
    )
    assert_same_rows(anti_join(left_df, right_df, ["key"]).collect(), [(2,), (None,)])


def test_running_aggregates_carry_across_slices(sliced_finely, scratch):
    rng = Random(5)
    keys = ["hot"] * 6 + ["a", "b", "c", None]
    rows = [
        (rng.choice(keys), step, rng.choice([None, *range(-9, 9)]))
        for step in range(600)
    ]
    rows += [("small", 0, 4), ("small", 1, 5)]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), r[1])), lambda r: r[0]
    ):
        seen = []
        for row in group:
            expected.append(
                (*row, *((sum(seen), min(seen), max(seen)) if seen else [None] * 3))
            )
            seen += [row[2]] if row[2] is not None else []

    df = make_df(sliced_finely, "key string, step int, value bigint", rows)
    timeline = Timeline.of(df, ["key"], ["step"], scratch)
    assert (
        timeline.sliced.groupBy("timeline_slice").count().agg(F.max("count")).first()[0]
        < 100
    )
    aggregations = {
        "sum": total("value"),
        "low": least("value"),
        "high": greatest("value"),
    }
    running_df = timeline.with_preceding(**aggregations).to_frame()
    assert_same_rows(running_df.collect(), expected)
    assert (
        max(Counter(running_df.select(spark_partition_id()).collect()).values()) < 100
    )


def test_as_of_join_uses_only_values_known_at_event_time(sliced_finely, scratch):
    rng = Random(6)
    times = [None, *range(12)]
    facts = [
        (rng.choice("aaaabz"), rng.choice(times[1:]), row_id) for row_id in range(400)
    ]
    updates = [
        (rng.choice("aab"), rng.choice(times), rng.randrange(999)) for _ in range(40)
    ]

    def get_max_as_of(key, time):
        return max(
            (v for k, t, v in updates if k == key and (t or 0) <= time), default=None
        )

    expected = [
        (key, time, row_id, get_max_as_of(key, time)) for key, time, row_id in facts
    ]
    joined_df = as_of_join(
        make_df(sliced_finely, "key string, time int, number int", facts),
        make_df(sliced_finely, "key string, since int, value int", updates),
        ["key"],
        at=col("time"),
        known_from=col("since"),
        value=col("value"),
        name="best",
        scratch=scratch,
    )
    assert_same_rows(joined_df.collect(), expected)


def test_medians_are_exact_for_groups_much_larger_than_sketch(sliced_finely, scratch):
    num_rows = 400_000
    row_id = col("id")
    distributions = create_map(
        *(lit("dense"), 1e15 + row_id * 7919 % num_rows),
        *(lit("tied"), when(row_id < num_rows / 2, 1.0).otherwise(2.0)),
        *(lit("wide"), F.pow(1.0004, row_id)),
        *(lit("few"), when(row_id < 3, row_id * 1.0)),
    )
    df = sliced_finely.range(0, num_rows, numPartitions=13).select(
        explode(distributions)
    )
    middle = num_rows // 2 - 1
    expected = [("dense", 1e15 + middle), ("tied", 1.0), ("wide", 1.0004**middle)]
    lower_median_rows = lower_medians(
        df, ["key"], "value", scratch, min_count=4
    ).collect()
    assert_same_rows(lower_median_rows, expected)
    assert dict(lower_median_rows)["dense"] == 1e15 + middle
    actual = dict(medians(df, ["key"], "value", scratch).collect())
    assert (actual["dense"], actual["tied"], actual["few"]) == (
        1e15 + middle + 0.5,
        1.5,
        1.0,
    )


def test_fills_missing_hours_between_first_and_last_hour(spark):
    rows = [(at("08 23:00"), 4), (None, 5), (at("09 03:00"), 6)]
    hourly_df = make_df(spark, "hour timestamp_ntz, count int", rows)
    gap_rows = [(at(f"09 0{hour}:00"), 0) for hour in range(3)]
    assert sorted(fill_missing_hours(hourly_df).collect()) == [
        rows[0],
        *gap_rows,
        rows[2],
    ]
    assert fill_missing_hours(hourly_df.filter("hour IS NULL")).count() == 0


def test_day_range_covers_whole_days_and_handles_empty_input(spark):
    df = make_df(
        spark, "time timestamp_ntz", [(at("02 23:59"),), (None,), (at("04 00:00"),)]
    )
    assert DayRange.spanning(df, "time") == DayRange(date(2025, 3, 2), date(2025, 3, 4))
    assert DayRange(last=date(2025, 3, 2)).filter(df, "time").count() == 1
    assert DayRange().filter(df, "time").count() == 3
    assert DayRange.spanning(df.limit(0), "time").filter(df, "time").count() == 0


@pytest.mark.parametrize("bad", [(1, 1), (2, None)])
def test_primary_key_check_rejects_duplicates_and_nulls(spark, bad):
    valid_rows = [(1, 1), (1, 2)]
    require_primary_key(make_df(spark, "a int, b int", valid_rows), ["a", "b"])
    with pytest.raises(DataTestFailure):
        require_primary_key(
            make_df(spark, "a int, b int", [*valid_rows, bad]), ["a", "b"]
        )
