"""Version log that tracks a table's active Parquet directories and files.

Each commit adds a small, numbered manifest that lists them. The manifest is created atomically,
and the commit takes effect as soon as it exists.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from transfermart.storage.files import Folder

# Any JSON-serializable, monotonically increasing value.
Position = int | str | list


class Progress(NamedTuple):
    """A writer's position, for idempotency. Writes at or before the committed one are skipped."""

    writer: str
    position: Position


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, storage layout and metadata.

    `columns` is a DDL string, and its ``NOT NULL`` constraints are enforced on write. If
    `time_column` is set, the table is partitioned by its date and each file is sorted by it.
    `slots_per_day` subdivides each day into time slots, and no file spans two slots. A `hashed`
    table stores a hash of its key, which is the only column a merge reads for unaffected rows.
    `options` records the job settings used to populate the table, so later runs can reuse them.
    """

    name: str
    columns: str
    key: Sequence[str] = ()
    time_column: str | None = None
    slots_per_day: int = 1
    hashed: bool = False
    description: str = ""
    depends_on: Sequence[str] = ()
    options: Mapping[str, bool] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A snapshot of a table after `number` commits.

    `paths` lists one directory per write and day, or its remaining files if some were replaced.
    `last_days` maps each writer to the latest day partition it has written to.
    """

    spec: TableSpec
    number: int = 0
    paths: Sequence[str] = ()
    positions: dict[str, Position] = field(default_factory=dict)
    last_days: dict[str, str] = field(default_factory=dict)

    def covers(self, progress: Progress | None) -> bool:
        """Return whether the write at `progress` has already been committed."""
        if progress is None or progress.writer not in self.positions:
            return False
        return self.positions[progress.writer] >= progress.position


def latest_version(log_dir: Folder) -> Version | None:
    """Find the latest version by exponential search, since streams create too many to list."""
    upper_bound = 1
    while log_dir.has(_file_name(upper_bound)):
        upper_bound *= 2
    number = bisect_left(
        range(1, upper_bound), True, key=lambda n: not log_dir.has(_file_name(n))
    )
    return read_version(log_dir, number) if number else None


def read_version(log_dir: Folder, number: int) -> Version:
    """Read version `number` from the log. Version numbers start at 1."""
    manifest = json.loads(log_dir.read_text(_file_name(number)))
    return Version(**{**manifest, "spec": TableSpec(**manifest["spec"])})


def publish_version(log_dir: Folder, version: Version) -> None:
    """Commit `version`. Raises `FileExistsError` if another writer committed that number first."""
    log_dir.publish_text(_file_name(version.number), json.dumps(asdict(version)))


def _file_name(number: int) -> str:
    return f"{number:010d}.json"
