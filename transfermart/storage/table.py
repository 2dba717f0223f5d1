"""Atomic append, merge and overwrite operations for Parquet tables.

Spark has no ``MERGE`` for plain Parquet, and overwriting partitions in place corrupts the table if
a job fails midway. Instead, every write goes to a new directory, a merge is an anti-join and a
union over the affected files, and a new version then records the active paths. A table supports
only one writer at a time.
"""

import uuid
import zlib
from collections import defaultdict
from collections.abc import Callable, Container, Hashable, Sequence
from dataclasses import replace
from datetime import date, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    inline,
    lit,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from transfermart.functions.clock import day_of
from transfermart.operators.days import ALL_DAYS, PARTITION_DAY, within_hours
from transfermart.operators.joins import lookup, anti_join
from transfermart.operators.key_filter import BloomFilter
from transfermart.storage.files import Folder
from transfermart.storage.scratch import Scratch
from transfermart.storage.versions import (
    Position,
    Progress,
    TableSpec,
    Version,
    latest_version,
    publish_version,
    read_version,
)

Audit = Callable[[DataFrame], None]

# A `DayRange` or a set of days, where None selects rows without a timestamp.
Days = Container[date | None]

# Tiered compaction: once a day has this many writes of one generation, they are merged on commit
# into one write of the next. This limits both directories per day and write amplification.
WRITES_PER_MERGE = 12

# On rewrite, smaller files are compacted by a shuffle. Larger files shuffle only affected rows.
LARGE_FILE_BYTES = 1 << 19

_WRITE = "write_id"
_SLOT = "partition_slot"
_KEY_HASH = "key_hash"

# Generation for writes that contain complete days. Tiered compaction never reaches it.
_FINAL_GENERATION = 99


class SchemaMismatch(Exception):
    """Raised when a DataFrame's column names or types do not match the table schema."""


class Table:
    """A versioned Parquet table. Each read returns a snapshot of the version current at the time.

    Rows are repartitioned by time on write unless the caller marks them as already `clustered`.
    Setting that flag on unclustered data only results in more files.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path.rstrip("/")
        self.spec = spec
        self._log = _version_log(spark, self.path)

    @classmethod
    def stored_at(cls, spark: SparkSession, path: str) -> Self | None:
        """Open the table at `path` using its stored spec, or return None if it does not exist."""
        version = latest_version(_version_log(spark, path))
        return version and cls(spark, path, version.spec)

    @property
    def version(self) -> int:
        """The number of commits so far, or 0 if the table has never been written."""
        return self._current().number

    @property
    def stored_spec(self) -> TableSpec:
        """The spec the table was written with. Only `replace` can change it."""
        return self._current().spec

    def position(self, writer: str) -> Position | None:
        """Return the last position committed by `writer`."""
        return self._current().positions.get(writer)

    def days(self) -> list[date]:
        """Return the non-empty day partitions in ascending order, using only metadata."""
        return sorted(
            {_parse_partition_day(path) for path in self._current().paths} - {None}
        )

    def days_of_others(self, writer: str) -> set[date | None]:
        """Return the days that may contain rows from writers other than `writer`."""
        current = self._current()
        other_last_days = [
            date.fromisoformat(day)
            for name, day in current.last_days.items()
            if name != writer
        ]
        days = map(_parse_partition_day, current.paths if other_last_days else ())
        return {day for day in days if day is None or day <= max(other_last_days)}

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read the table. Partitions outside `days` are pruned before file listing."""
        return self.scan(days).drop(PARTITION_DAY)

    def scan(self, days: Days = ALL_DAYS) -> DataFrame:
        """Like `read`, but keep the partition column so downstream filters can prune partitions."""
        current = self._current()
        return self._scan(current.spec, _filter_paths_by_day(current, days)).drop(
            _WRITE, _SLOT, _KEY_HASH
        )

    def read_hours(self, hours: set[datetime]) -> DataFrame:
        """Read the rows in the given hours. Files are sorted by time, enabling data skipping."""
        df = self.read({hour.date() for hour in hours})
        return df.filter(within_hours(self.spec.time_column, hours))

    def read_since(self, version: int) -> DataFrame:
        """Read the rows written after `version`, including older rows that were rewritten."""
        current = self._current()
        previous_paths = read_version(self._log, version).paths if version else ()
        previous_dirs = {_folder(path) for path in previous_paths}
        return self._read(
            current.spec, [x for x in current.paths if _folder(x) not in previous_dirs]
        )

    def read_around(self, df: DataFrame, days: Days = ALL_DAYS) -> DataFrame:
        """Read all rows of the files within `days` that contain a key from `df`."""
        current = self._current()
        keys_df = df.select(*current.spec.key)
        return self._read(current.spec, self._files_holding(current, keys_df, days))

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        audit: Audit | None = None,
        clustered: bool = False,
    ) -> None:
        """Overwrite the table with `df`, using the declared schema even if it has changed."""
        current = replace(self._current(), spec=self.spec, paths=())
        if not current.covers(progress):
            added = self._write(self.spec, df, audit, _FINAL_GENERATION, clustered)
            self._commit(current, [], added, progress)

    def append(
        self, df: DataFrame, progress: Progress | None = None, clustered: bool = False
    ) -> DataFrame:
        """Append `df` and return the written rows, read back from storage."""
        current = self._current()
        added = []
        if not current.covers(progress):
            added = self._write(current.spec, df, clustered=clustered)
            self._commit(current, [], added, progress)
        return self._read(current.spec, added)

    def insert_missing(
        self, df: DataFrame, progress: Progress | None = None
    ) -> DataFrame:
        """Insert-only merge: append and return the rows whose key is not yet in the table.

        Keys containing a null never match, and duplicates within `df` are all inserted. `df` is
        evaluated twice.
        """
        return self.append(anti_join(df, self.read_around(df), self.spec.key), progress)

    def upsert(
        self,
        df: DataFrame,
        *,
        days: Days = ALL_DAYS,
        progress: Progress | None = None,
        audit: Audit | None = None,
        clustered: bool = False,
    ) -> DataFrame:
        """Insert `df`, replacing existing rows within `days` that have the same key.

        Returns the upserted rows as stored. `audit` runs on them first and can raise to abort.
        """
        current = self._current()
        spec = current.spec
        if current.covers(progress):
            return self._read(spec, [])
        added = self._write(spec, df, audit, clustered=clustered)
        written_df = self._read(spec, added)
        matched_files = []
        rewritten_paths = []
        if added:
            matched_files = self._files_holding(
                current, written_df.select(*spec.key), days
            )
        if matched_files:
            rewritten_paths = self._rewrite(
                spec, matched_files, written_df.select(*spec.key), self._read(spec, [])
            )
        self._commit(current, matched_files, added + rewritten_paths, progress)
        return written_df

    def replace_matching(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        *,
        days: Days = ALL_DAYS,
        progress: Progress | None = None,
    ) -> None:
        """Delete the rows within `days` that match `keys_df` on all its columns, and insert `df`.

        `keys_df` is evaluated up to three times.
        """
        current = self._current()
        if current.covers(progress):
            return
        _validate_schema(df, current.spec)
        matched_files = self._files_holding(current, keys_df, days)
        added = self._rewrite(current.spec, matched_files, keys_df, df)
        self._commit(current, matched_files, added, progress)

    def compact(self, days: Days = ALL_DAYS) -> None:
        """Compact each fragmented day partition in `days` into a single directory."""
        current = self._current()
        if fragmented := _find_fragmented_paths(
            _filter_paths_by_day(current, days), _parse_partition_day, 2
        ):
            df = self._read(current.spec, fragmented)
            compacted = self._write(current.spec, df, generation=_FINAL_GENERATION)
            self._commit(
                replace(current, paths=[*current.paths, *compacted]),
                fragmented,
                [],
                None,
            )

    def unused_folders(self) -> list[str]:
        """Return unreferenced paths: those replaced, or written by a failed or in-progress job.

        The owner can delete them once all jobs started before this call have finished.
        """
        current = self._current()
        write_dirs = [
            name for name in Folder(self.spark, self.path).names() if _WRITE in name
        ]
        all_paths = [
            path
            for write_dir in write_dirs
            for path in self._folders_of(current.spec, write_dir)
        ]
        return [
            f"{self.path}/{path}" for path in self._without(all_paths, current.paths)
        ]

    def _current(self) -> Version:
        return latest_version(self._log) or Version(self.spec)

    def _commit(
        self,
        base: Version,
        removed: Sequence[str],
        added: list[str],
        progress: Progress | None,
    ) -> None:
        paths = self._merged(base.spec, self._without(base.paths, removed) + added)
        positions = {**base.positions, **dict([progress] if progress else [])}
        writer = progress.writer if progress else ""
        last_days = {**base.last_days}
        for path in added:
            last_days[writer] = max(
                last_days.get(writer, ""), str(_parse_partition_day(path) or date.min)
            )
        version = Version(
            base.spec, base.number + 1, sorted(paths), positions, last_days
        )
        publish_version(self._log, version)

    def _merged(self, spec: TableSpec, paths: list[str]) -> list[str]:
        """Compact days with too many writes of one generation and return the resulting paths."""
        while fragmented := _find_fragmented_paths(
            paths,
            lambda x: (_parse_partition_day(x), _parse_generation(x)),
            WRITES_PER_MERGE,
        ):
            min_generation = min(map(_parse_generation, fragmented))
            to_compact = [
                path for path in fragmented if _parse_generation(path) == min_generation
            ]
            compacted = self._write(
                spec, self._read(spec, to_compact), generation=min_generation + 1
            )
            paths = self._without(paths, to_compact) + compacted
        return paths

    def _without(
        self, paths: Sequence[str], excluded_paths: Sequence[str]
    ) -> list[str]:
        """Return `paths` minus `excluded_paths`, expanding partly excluded directories to files."""
        excluded = {*excluded_paths}
        affected_dirs = {_folder(path) for path in excluded_paths}
        remaining = (path for path in paths if path not in excluded)
        expanded = (
            self._files_of(path) if path in affected_dirs else [path]
            for path in remaining
        )
        return [
            entry for entries in expanded for entry in entries if entry not in excluded
        ]

    def _write(
        self,
        spec: TableSpec,
        df: DataFrame,
        audit: Audit | None = None,
        generation: int = 0,
        clustered: bool = False,
    ) -> list[str]:
        """Write `df` to new, uncommitted directories and return their paths."""
        write_dir = f"{_WRITE}={generation}-{uuid.uuid4().hex}"
        df = _conform_to_schema(df, spec)
        df = _sort_for_write(df if clustered else _cluster(df, spec), spec)
        if spec.hashed:
            df = df.withColumn(_KEY_HASH, xxhash64(*spec.key))
        df.write.partitionBy(_levels(spec)).parquet(f"{self.path}/{write_dir}")
        written_paths = self._folders_of(spec, write_dir)
        if audit:
            audit(self._read(spec, written_paths))
        return written_paths

    def _folders_of(self, spec: TableSpec, write_dir: str) -> list[str]:
        return self._children(write_dir) if spec.time_column else [write_dir]

    def _files_of(self, path: str) -> list[str]:
        if path.endswith(".parquet"):
            return [path]
        return [
            file for child in self._children(path) for file in self._files_of(child)
        ]

    def _children(self, parent_dir: str) -> list[str]:
        names = Folder(self.spark, f"{self.path}/{parent_dir}").names()
        return [
            f"{parent_dir}/{name}" for name in names if not name.startswith(("_", "."))
        ]

    def _files_holding(
        self, current: Version, keys_df: DataFrame, days: Days
    ) -> list[str]:
        """Find the files within `days` that contain a row matching `keys_df` on all its columns.

        The join uses only hashes. A collision causes an unnecessary rewrite but changes no data.
        """
        spec = current.spec
        candidate_paths = _filter_paths_by_day(current, days)
        if not candidate_paths:
            return []
        key_hash = xxhash64(*keys_df.columns).alias(_KEY_HASH)
        file = substring_index("_metadata.file_path", "/", -len(_levels(spec)) - 2)
        folder = substring_index(file, "/", 2 if spec.time_column else 1)
        existing_df = self._scan(spec, candidate_paths).select(
            _stored_hash(spec, keys_df.columns),
            crc32(folder).alias("folder"),
            crc32(file).alias("file"),
        )
        matched_df = (
            existing_df.join(keys_df.select(key_hash), _KEY_HASH, "semi")
            .drop(_KEY_HASH)
            .distinct()
        )
        checksums = {checksum for row in matched_df.collect() for checksum in row}
        matched_paths = (
            path
            for path in candidate_paths
            if zlib.crc32(_folder(path).encode()) in checksums
        )
        files = (file for path in matched_paths for file in self._files_of(path))
        return [file for file in files if zlib.crc32(file.encode()) in checksums]

    def _rewrite(
        self, spec: TableSpec, files: list[str], keys_df: DataFrame, df: DataFrame
    ) -> list[str]:
        """Write `df` plus the rows of `files` with no match in `keys_df`; return the new paths."""
        if not files:
            return self._write(spec, df)
        key_cols = keys_df.columns
        table_dir = Folder(self.spark, self.path)
        large_files = [
            file for file in files if table_dir.size(file) >= LARGE_FILE_BYTES
        ]
        small_files_df = self._read(spec, sorted({*files} - {*large_files}))
        if not large_files:
            return self._write(
                spec, df.unionByName(lookup(small_files_df, keys_df, key_cols, "anti"))
            )
        existing_df = self._scan(spec, files).select(_stored_hash(spec, key_cols))
        matched_df = existing_df.join(
            keys_df.select(xxhash64(*key_cols).alias(_KEY_HASH)), _KEY_HASH, "semi"
        )
        with Scratch(self.spark, self.path) as scratch:
            bloom_filter = BloomFilter.of(matched_df, scratch)
            candidates_df, unmatched_df = bloom_filter.split(
                self._read(spec, large_files), key_cols
            )
            keys_df, _ = bloom_filter.split(keys_df, key_cols)
            retained_df = lookup(
                candidates_df.unionByName(small_files_df), keys_df, key_cols, "anti"
            )
            clustered_df = _cluster(df.unionByName(retained_df), spec)
            return self._write(
                spec, clustered_df.unionByName(unmatched_df), clustered=True
            )

    def _read(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        return self._scan(spec, paths).drop(_WRITE, PARTITION_DAY, _SLOT, _KEY_HASH)

    def _scan(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        partition_fields = map("{} {}".format, _levels(spec), ("date", "int"))
        schema_ddl = ", ".join(
            [spec.columns, f"{_KEY_HASH} bigint", f"{_WRITE} string", *partition_fields]
        )
        if not paths:
            schema = StructType.fromDDL(schema_ddl).toNullable()
            null_row_df = self.spark.range(1).select(
                inline(array(lit(None).cast(schema)))
            )
            return null_row_df.limit(0)
        reader = self.spark.read.schema(schema_ddl).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{path}" for path in paths))


def _version_log(spark: SparkSession, path: str) -> Folder:
    return Folder(spark, f"{path}/_versions")


def _stored_hash(spec: TableSpec, columns: list[str]) -> Column:
    """Return the hash of `columns`, using the precomputed key hash when available."""
    if spec.hashed and columns == list(spec.key):
        return col(_KEY_HASH)
    return xxhash64(*columns).alias(_KEY_HASH)


def _validate_schema(df: DataFrame, spec: TableSpec) -> None:
    expected = {
        (f.name, f.dataType.simpleString()) for f in StructType.fromDDL(spec.columns)
    }
    if set(df.dtypes) != expected:
        raise SchemaMismatch(
            f"{spec.name}: the rows lack {sorted(expected - set(df.dtypes))}"
            f" and bring {sorted(set(df.dtypes) - expected)}"
        )


def _conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns in schema order and enforce ``NOT NULL`` constraints."""
    _validate_schema(df, spec)
    not_null_template = (
        "coalesce(`{0}`, raise_error('{1}.{0} must not be null')) AS `{0}`"
    )
    fields = StructType.fromDDL(spec.columns)
    return df.selectExpr(
        *(
            f"`{f.name}`" if f.nullable else not_null_template.format(f.name, spec.name)
            for f in fields
        )
    )


def _levels(spec: TableSpec) -> list[str]:
    """Return the partition columns used within each write directory."""
    if spec.time_column is None:
        return []
    return [PARTITION_DAY, _SLOT] if spec.slots_per_day > 1 else [PARTITION_DAY]


def _cluster(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rebalance rows into evenly sized tasks with few time slots each, even under time skew."""
    if partition_cols := _levels(spec):
        return (
            _with_partition_columns(df, spec)
            .hint("rebalance", *partition_cols)
            .drop(*partition_cols)
        )
    return df.hint("rebalance")


def _sort_for_write(df: DataFrame, spec: TableSpec) -> DataFrame:
    if partition_cols := _levels(spec):
        return _with_partition_columns(df, spec).sortWithinPartitions(
            *partition_cols, spec.time_column
        )
    return df


def _with_partition_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    slot = (F.hour(spec.time_column) * spec.slots_per_day / 24).cast("int")
    return df.withColumns(dict(zip(_levels(spec), (day_of(spec.time_column), slot))))


def _parse_partition_value(path: str, column: str) -> str:
    return path.partition(f"{column}=")[2].partition("/")[0]


def _parse_partition_day(path: str) -> date | None:
    """Parse the partition day from `path`, or return None if its rows have no timestamp."""
    value = _parse_partition_value(path, PARTITION_DAY)
    return date.fromisoformat(value) if value[:1].isdigit() else None


def _parse_generation(path: str) -> int:
    return int(_parse_partition_value(path, _WRITE).partition("-")[0])


def _folder(path: str) -> str:
    """Truncate `path` to its write and day partition directory."""
    return "/".join(
        part for part in path.split("/") if part.startswith((_WRITE, PARTITION_DAY))
    )


def _filter_paths_by_day(version: Version, days: Days) -> list[str]:
    return [path for path in version.paths if _parse_partition_day(path) in days]


def _find_fragmented_paths(
    paths: list[str], group_key: Callable[[str], Hashable], min_writes: int
) -> list[str]:
    """Return the paths of all groups that span at least `min_writes` writes."""
    groups = defaultdict(list)
    for path in paths:
        groups[group_key(path)].append(path)
    return [
        path
        for group in groups.values()
        if len({*map(_folder, group)}) >= min_writes
        for path in group
    ]
