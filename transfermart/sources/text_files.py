"""Read plain text files with per-file line numbers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from transfermart.operators.joins import lookup
from transfermart.storage.scratch import Scratch

LINE_ORDER = ("file", "line_number")


def read_numbered_lines(spark: SparkSession, path: str, scratch: Scratch) -> DataFrame:
    """Read a file, glob or directory tree as ``file``, ``line_number`` (1-based) and ``line``.

    Large files are read in multiple splits. Lines are numbered within each split, then offset by
    the line count of the preceding splits, so no file has to be processed by a single task.
    """
    lines_df = scratch.pin(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy("file", "split").agg(
        count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_number = F.sum("lines").over(Window.partitionBy("file").orderBy("split"))
    offsets_df = splits_df.select(
        "file", "split", (last_line_number - col("last_place")).alias("shift")
    )
    joined_df = lookup(lines_df, scratch.pin(offsets_df), ["file", "split"], "inner")
    return joined_df.select(
        "file", (col("place") + col("shift")).alias("line_number"), "line"
    )
