"""Store intermediate results in the checkpoint directory so that they survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from transfermart.session import session_settings
from transfermart.storage.files import TempFolder

# Set by `cleaning_up` to redirect the checkpoint directory to one of its subdirectories.
_SCOPE_KEY = "transfermart.scratch.scope"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only local mode may do without the setting."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return spark.conf.get(_SCOPE_KEY, configured_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    # Spark manages this directory and deletes it when the session ends.
    sc.setCheckpointDir(f"{SparkFiles.getRootDirectory()}/checkpoints")
    return sc.getCheckpointDir()


class Scratch:
    """A private directory under the checkpoint directory, or a `parent_dir` all executors share.

    When used as a context manager, it is deleted on exit. Otherwise it is retained, because
    DataFrames returned to the caller still read from it; see `cleaning_up`.
    """

    def __init__(self, spark: SparkSession, parent_dir: str | None = None):
        self._spark = spark
        self._folder = TempFolder(
            spark, parent_dir or get_checkpoint_dir(spark), "scratch"
        )
        self._pins: dict[DataFrame, TempFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._folder.remove()

    def location(self, name: str) -> str:
        """Return a path that is valid for the lifetime of the scratch space."""
        return f"{self._folder.path}/{name}"

    def pin(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize `df` to Parquet and return a DataFrame that reads it back.

        This truncates the lineage, freezes non-deterministic results, and gives the optimizer
        accurate size statistics for choosing a join strategy. In a loop, pass the previous result
        as `replacing` to delete its files.
        """
        temp_dir = TempFolder(self._spark, self._folder.path, "pin")
        df.write.parquet(temp_dir.path)
        materialized_df = self._spark.read.schema(df.schema).parquet(temp_dir.path)
        self._pins[materialized_df] = temp_dir
        if replacing in self._pins:
            self._pins.pop(replacing).remove()
        return materialized_df


@contextmanager
def cleaning_up(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything the session wrote to the checkpoint directory within the block.

    Report results must be consumed inside the block.
    """
    with Scratch(spark) as scratch, session_settings(
        spark, {_SCOPE_KEY: scratch.location("scope")}
    ):
        yield
