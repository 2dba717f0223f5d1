"""Tests that table writes are atomic, rewrite only affected files, and never delete files."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from tests.comparing import assert_same_rows
from tests.rows import at, make_df
from transfermart.operators.days import DayRange
from transfermart.storage import table as stored_tables
from transfermart.storage.files import Folder, TempFolder
from transfermart.storage.scratch import Scratch, cleaning_up, get_checkpoint_dir
from transfermart.storage.table import SchemaMismatch
from transfermart.storage.versions import Progress, TableSpec
from transfermart.storage.warehouse import Warehouse

COLUMNS = "key int, time timestamp_ntz, value string NOT NULL"
SPEC = TableSpec("things", COLUMNS, key=("key",), time_column="time")
STORED_ROWS = [
    (1, at("01 10:00"), "a"),
    (2, at("02 10:00"), "b"),
    (3, None, "c"),
    (None, None, "d"),
]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, list(values))


@pytest.fixture
def table(warehouse, rows):
    stored = warehouse.table(SPEC)
    stored.replace(rows(*STORED_ROWS))
    return stored


def test_unwritten_table_is_empty_and_cannot_be_opened_by_name(warehouse):
    assert warehouse.table(SPEC).read().collect() == []
    assert warehouse.table(SPEC).read().columns == ["key", "time", "value"]
    with pytest.raises(LookupError):
        warehouse.open("things")


def test_upsert_moves_rows_between_partitions_without_rewriting_other_files(
    table, rows
):
    first_day = DayRange(date(2025, 3, 1), date(2025, 3, 1))
    original_files = table.read(first_day).inputFiles()
    changes = [
        (2, at("05 10:00"), "moved"),
        (3, at("05 11:00"), "timed"),
        (None, None, "again"),
    ]
    table.upsert(rows(*changes))
    assert_same_rows(table.read().collect(), [STORED_ROWS[0], STORED_ROWS[3], *changes])
    assert table.days() == [date(2025, 3, 1), date(2025, 3, 5)]
    assert table.read(first_day).inputFiles() == original_files


def test_replace_matching_deletes_and_inserts_in_one_commit(table, rows):
    version = table.version
    table.replace_matching(
        rows(*STORED_ROWS[:2]).select("value"), rows((9, None, "new"))
    )
    assert_same_rows(table.read().collect(), [*STORED_ROWS[2:], (9, None, "new")])
    assert table.version == version + 1


def test_insert_missing_keeps_existing_rows_and_inserts_duplicates_and_null_keys(
    table, rows
):
    new_rows = [(7, None, "x"), (7, None, "x"), (None, None, "y")]
    assert_same_rows(
        table.insert_missing(rows((1, None, "changed"), *new_rows)).collect(), new_rows
    )
    assert_same_rows(table.read().collect(), STORED_ROWS + new_rows)


def test_write_at_already_committed_position_is_skipped(table, rows):
    for position in (0, 1, 1, 0):
        table.append(rows((10 + position, None, "x")), Progress("loader", position))
    table.append(rows((20, None, "x")), Progress("another", 0))
    assert table.read().count() == len(STORED_ROWS) + 3
    assert table.position("loader") == 1


def test_failed_writes_leave_table_unchanged(table, rows):
    def fail_audit(_):
        raise ValueError("audit")

    with pytest.raises(Exception, match="things.value must not be null"):
        table.append(rows((8, None, "fine"), (9, None, None)))
    with pytest.raises(ValueError, match="audit"):
        table.replace(rows((9, None, "x")), audit=fail_audit)
    for mismatched_df in (
        rows().withColumn("more", lit(1)),
        rows().withColumn("key", lit("1")),
    ):
        with pytest.raises(SchemaMismatch):
            table.upsert(mismatched_df)
    assert table.version == 1
    assert_same_rows(table.read().collect(), STORED_ROWS)


def test_second_concurrent_writer_fails(table, warehouse, rows):
    def write_concurrently(_):
        warehouse.table(SPEC).append(rows((8, None, "first")))

    with pytest.raises(FileExistsError):
        table.upsert(rows((9, None, "second")), audit=write_concurrently)
    assert_same_rows(table.read().collect(), [*STORED_ROWS, (8, None, "first")])


def test_reads_have_snapshot_isolation(table, rows):
    snapshot = table.read()
    table.replace(rows((9, None, "x")))
    assert_same_rows(snapshot.collect(), STORED_ROWS)


def test_compaction_preserves_rows_and_reduces_file_count(table, rows):
    new_rows = [(10 + i, at("01 12:00"), "x") for i in range(4)]
    for row in new_rows:
        table.append(rows(row))
    table.compact(DayRange(last=date(2025, 3, 1)))
    assert len(table.read().inputFiles()) == 3
    assert_same_rows(table.read().collect(), STORED_ROWS + new_rows)


def test_tiered_compaction_merges_small_writes_and_skips_full_writes(
    table, rows, monkeypatch
):
    monkeypatch.setattr(stored_tables, "WRITES_PER_MERGE", 2)
    original_files = set(table.read().inputFiles())
    extra_file_counts = []
    new_rows = [(10 + i, at("01 12:00"), "x") for i in range(4)]
    for row in new_rows:
        table.append(rows(row))
        extra_file_counts.append(len(original_files ^ set(table.read().inputFiles())))
    assert extra_file_counts == [1, 1, 2, 1]
    assert_same_rows(table.read().collect(), STORED_ROWS + new_rows)
    assert_same_rows(table.read_since(1).collect(), new_rows)


def test_day_filter_can_select_null_timestamp_partition(table):
    assert_same_rows(table.read({date(2025, 3, 2), None}).collect(), STORED_ROWS[1:])


def test_unused_folders_are_reported_but_not_removed(table, rows):
    assert table.unused_folders() == []
    table.upsert(rows((2, at("05 10:00"), "moved")))
    (unused,) = table.unused_folders()
    assert unused.endswith("2025-03-02") and Path(unused).is_dir()
    assert not any(unused in file for file in table.read().inputFiles())


def test_tables_are_readable_by_name_from_path_with_special_characters(
    spark, tmp_path, rows
):
    session = spark.newSession()
    Warehouse(session, str(tmp_path / "a b=c%ü")).table(SPEC).replace(
        rows(*STORED_ROWS)
    )
    reopened = Warehouse(session, f"{(tmp_path / 'a b=c%ü')}/")
    reopened.open("things").upsert(rows((1, None, "z")))
    reopened.register_views()
    assert session.sql("SELECT max(value), count(*) FROM things").first() == ("z", 4)


def test_table_opened_by_name_retains_its_key(table, warehouse, rows):
    inserted = warehouse.open("things").insert_missing(
        rows(STORED_ROWS[0], (9, None, "new"))
    )
    assert inserted.collect() == [(9, None, "new")]


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unrelated_df = Scratch(spark).pin(spark.range(3))
    with Scratch(spark) as scratch:
        file, *_ = scratch.pin(spark.range(3)).inputFiles()
    assert Folder(spark, get_checkpoint_dir(spark)).absolute_path in file
    assert not Path(file.removeprefix("file://")).exists()
    assert unrelated_df.count() == 3


def test_pin_deletes_files_of_replaced_dataframe(spark, scratch):
    first = scratch.pin(spark.range(3), replacing=spark.range(1))
    file, *_ = first.inputFiles()
    assert scratch.pin(first.filter("id > 0"), replacing=first).count() == 2
    assert not Path(file.removeprefix("file://")).exists()


def test_cleanup_deletes_only_files_created_within_its_context(spark):
    existing_df = Scratch(spark).pin(spark.range(3))
    with cleaning_up(spark):
        file, *_ = Scratch(spark).pin(spark.range(3)).inputFiles()
    assert Folder(spark, get_checkpoint_dir(spark)).absolute_path in file
    assert not Path(file.removeprefix("file://")).exists()
    assert existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_published_folder_is_not_overwritten_or_removed(spark, tmp_path):
    first, second = (TempFolder(spark, str(tmp_path), "draft") for _ in range(2))
    first.publish_text("note", "first")
    second.publish_text("note", "second")
    destination = Folder(spark, str(tmp_path / "shelf"))
    first.publish(destination, "book")
    with pytest.raises(FileExistsError):
        second.publish(destination, "book")
    first.remove()
    assert Folder(spark, f"{destination.path}/book").names() == ["note"]
    assert (tmp_path / "shelf/book/note").read_text() == "first"
