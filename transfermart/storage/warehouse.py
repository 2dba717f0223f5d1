"""A directory-based catalog of named tables."""

import json
from dataclasses import asdict
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from transfermart.storage.files import Folder, TempFolder
from transfermart.storage.scratch import get_checkpoint_dir
from transfermart.storage.table import Table
from transfermart.storage.versions import TableSpec


class NoSuchTable(LookupError):
    """Raised when the requested table does not exist in the warehouse."""


class Warehouse:
    """Storage for tables, streaming checkpoints and models that persist between job runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in the checkpoint directory, to run a job with clean state."""
        return cls(
            spark, TempFolder(spark, get_checkpoint_dir(spark), "warehouse").path
        )

    def table(self, spec: TableSpec) -> Table:
        """Return the table defined by `spec`. It reads as empty until the first write."""
        return Table(self.spark, self.location("tables", spec.name), spec)

    def open(self, name: str) -> Table:
        """Open an existing table by name, using its stored spec."""
        table = self._stored(name)
        if table is None:
            raise NoSuchTable(f"no table {name!r} in {self.root}")
        return table

    def read(self, name: str) -> DataFrame:
        """Read an existing table by name."""
        return self.open(name).read()

    def table_names(self) -> list[str]:
        """Return the names of all existing tables."""
        dir_names = Folder(self.spark, self.location("tables")).names()
        return [name for name in dir_names if self._stored(name)]

    def register_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)

    def declare_view(self, spec: TableSpec) -> None:
        """Save a view's schema and descriptions if they are not already stored."""
        views_dir = Folder(self.spark, self.location("views"))
        if not views_dir.has(f"{spec.name}.json"):
            views_dir.publish_text(f"{spec.name}.json", json.dumps(asdict(spec)))

    def declared_views(self) -> list[TableSpec]:
        """Return the specs of all declared views."""
        views_dir = Folder(self.spark, self.location("views"))
        spec_files = (name for name in views_dir.names() if name.endswith(".json"))
        return [
            TableSpec(**json.loads(views_dir.read_text(name))) for name in spec_files
        ]

    def location(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join((self.root, *parts))

    def _stored(self, name: str) -> Table | None:
        return Table.stored_at(self.spark, self.location("tables", name))
