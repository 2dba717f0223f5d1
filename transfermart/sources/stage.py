"""Read and write the staging directory, which receives Parquet log files from an archive.

A staged file is identified by its relative path, such as ``logs/date=2025-03-01/logs.parquet``.
Names that sort later are newer. A staged file may also be a directory of Spark part files.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    position,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    url_decode,
    when,
)

from transfermart.schemas import ARCHIVE_FILE
from transfermart.sources.tables import stream_files
from transfermart.storage.files import Folder

# Spark's placeholder for an empty string in a partition directory name.
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_PART_FILE_PATTERN = r"/part-[^/]*\z"


def write_staged_logs(staged_logs: DataFrame, stage_dir: str) -> None:
    """Append logs to the staging directory, as one staged file per ``file_name``."""
    staged_logs.write.mode("append").partitionBy("file_name").parquet(stage_dir)


def read_latest_file(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Read the staged file whose name sorts last, adding a ``file_name`` column.

    The staging directory is listed once, and no other file is opened.
    """
    files_df = spark.read.format("binaryFile").load(stage_dir, recursiveFileLookup=True)
    name_col = _file_name(spark, stage_dir)
    path_col = col("path")
    parts_dir = regexp_replace(path_col, _PART_FILE_PATTERN, "")
    single_file_path = when(path_col.endswith(concat(lit("/"), name_col)), path_col)
    (latest_file,) = files_df.agg(
        F.max(struct(name_col, single_file_path.otherwise(parts_dir)))
    ).first()
    name, path = latest_file or (None, stage_dir)
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    logs_df = spark.read.schema(ARCHIVE_FILE).parquet(
        escaped_path, recursiveFileLookup=True
    )
    return logs_df.withColumn("file_name", lit(name).cast("string"))


def stream_stage(
    spark: SparkSession, stage_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream logs from staged files as they arrive, adding a ``file_name`` column."""
    logs_df = stream_files(spark, stage_dir, ARCHIVE_FILE, max_files=max_files)
    return logs_df.withColumn("file_name", _file_name(spark, stage_dir))


def _file_name(spark: SparkSession, stage_dir: str) -> Column:
    """Derive each row's staged file name from its source file path."""
    path = _unescape(col("_metadata.file_path"))
    root = lit(f"{Folder(spark, stage_dir).absolute_path}/")
    relative_path = substr(path, position(root, path) + length(root))
    staged_path = regexp_replace(relative_path, _PART_FILE_PATTERN, "")
    # `write_staged_logs` stores file names as escaped partition values.
    partition_value = regexp_extract(staged_path, r"\Afile_name=(.*)", 1)
    return (
        when(partition_value == _EMPTY_PARTITION_VALUE, "")
        .when(partition_value != "", _unescape(partition_value))
        .otherwise(staged_path)
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))
