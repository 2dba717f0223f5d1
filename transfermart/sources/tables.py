"""Readers for source tables, stored as ``<table>.<format>`` files or folders in one directory."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from transfermart.schemas import SOURCE_SCHEMAS

# Returns a table's current contents. A DataFrame's file listing is fixed at creation, so a stream
# that needs up-to-date prices or tokens takes a Reader and calls it for every micro-batch.
Reader = Callable[[], DataFrame]

# The file source skips files that are older than this when first discovered. Old files are still
# needed after a long outage, so the limit is effectively disabled.
_MAX_FILE_AGE = "36500d"

# Fail on malformed records in text formats instead of parsing them as nulls.
_STRICT_READ_OPTIONS = {"mode": "FAILFAST"}


def read_source(
    spark: SparkSession, data_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a source table using its declared schema."""
    reader = (
        spark.read.format(file_format)
        .schema(SOURCE_SCHEMAS[name])
        .options(**_STRICT_READ_OPTIONS)
    )
    return reader.load(f"{data_dir}/{name}.{file_format}")


def source_reader(spark: SparkSession, data_dir: str, name: str) -> Reader:
    """Return a `Reader` that reloads a source table on each call."""
    return partial(read_source, spark, data_dir, name)


def stream_files(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream files from `input_dir` recursively, using the given schema.

    If `max_files` is set, a backlog is processed in batches of that many files, oldest first.
    """
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**_STRICT_READ_OPTIONS)
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE).load(
        input_dir
    )


def stream_source(
    spark: SparkSession,
    input_dir: str,
    name: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream a source table's rows as they arrive in `input_dir`."""
    return stream_files(spark, input_dir, SOURCE_SCHEMAS[name], file_format, max_files)


def stream_in_place(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a Parquet source table directly from `data_dir`."""
    # The file source rejects a path to a single file, but accepts a glob matching only that file.
    return stream_source(spark, f"{data_dir}/{{{name}}}.parquet", name)
