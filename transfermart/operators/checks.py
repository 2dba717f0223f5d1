"""Data quality tests that report which rows of a relation violate each rule."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)


class DataTestFailure(Exception):
    """Raised when a table fails a required data test."""


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``."""
    return rows.groupBy(*key).agg(count("*").alias("row_count")).filter("row_count > 1")


def require_primary_key(rows: DataFrame, key: Sequence[str]) -> None:
    """Raise `DataTestFailure` unless the key is unique and all its columns are non-null.

    Rows are counted by key hash first. Only keys with a null or a duplicate hash are then counted
    by their full value.
    """
    has_null = any_of(isnull(name) for name in key)
    key_hash = xxhash64(*key)
    by_hash = rows.groupBy(key_hash.alias("suspect_hash"))
    flagged = by_hash.agg(((count("*") > 1) | bool_or(has_null)).alias("is_suspect"))
    suspect_hashes = flagged.filter("is_suspect")
    if not suspect_hashes.count():
        return
    suspect_keys = rows.select(*key).join(
        suspect_hashes, key_hash == col("suspect_hash"), "semi"
    )
    key_counts = suspect_keys.groupBy(*key).agg(count("*").alias("row_count"))
    null_count, duplicate_count = key_counts.agg(
        count_if(has_null), count_if(col("row_count") > 1)
    ).first()
    if null_count or duplicate_count:
        raise DataTestFailure(
            f"key ({', '.join(key)}): {null_count} values hold a null, {duplicate_count} are repeated"
        )


@dataclass(frozen=True)
class DataTestSuite:
    """Row-level and uniqueness tests for one relation.

    `row_tests` maps each test name to its failure condition; `with_context` may add columns those
    conditions need. The uniqueness test, named by `key_test`, reports one failure per duplicated
    value of `key`.
    """

    relation: str
    rows: DataFrame
    row_tests: Mapping[str, Column]
    key_test: str
    key: Sequence[str]
    with_context: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def failures(self) -> DataFrame:
        """Return one row per failure, with the offending row or key as JSON."""
        failed_tests = array(
            *(when(condition, name) for name, condition in self.row_tests.items())
        )
        row_failures = self.with_context(self.rows).select(
            explode(array_compact(failed_tests)).alias("test_name"),
            _as_json(self.rows.columns),
        )
        key_failures = find_duplicate_keys(self.rows, self.key).select(
            lit(self.key_test).alias("test_name"), _as_json([*self.key, "row_count"])
        )
        return row_failures.unionByName(key_failures).select(
            lit(self.relation).alias("relation"), "*"
        )

    def tests(self) -> DataFrame:
        """Return one row per test, with the number of rows checked."""
        test_names = array(*(lit(name) for name in (*self.row_tests, self.key_test)))
        return self.rows.agg(count("*").alias("rows_checked")).select(
            lit(self.relation).alias("relation"),
            explode(test_names).alias("test_name"),
            "rows_checked",
        )


def all_failures(suites: Sequence[DataTestSuite]) -> DataFrame:
    """Union the failures of all suites."""
    return reduce(DataFrame.unionByName, (suite.failures() for suite in suites))


def summarise(suites: Sequence[DataTestSuite], failures: DataFrame) -> DataFrame:
    """Return one row per relation and test, with a ``failures`` count and a ``passed`` flag."""
    tests = reduce(DataFrame.unionByName, (suite.tests() for suite in suites))
    failure_counts = failures.groupBy("relation", "test_name").agg(
        count("*").alias("failures")
    )
    summary = tests.join(failure_counts, ["relation", "test_name"], "left").fillna(
        {"failures": 0}
    )
    return summary.withColumn("passed", col("failures") == 0)


def _as_json(columns: Sequence[str]) -> Column:
    return to_json(struct(*columns), {"ignoreNullFields": "false"}).alias("failing_row")
