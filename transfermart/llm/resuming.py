"""Checkpoint pipeline stages so that an interrupted job resumes after its last completed stage.

Each stage attempt writes to a new directory, which is recorded in a marker file on success.
Nothing is overwritten, and partial output from failed attempts is never read.
"""

from collections.abc import Callable, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from transfermart.llm.corpus import read_documents
from transfermart.storage.files import Folder, TempFolder
from transfermart.storage.scratch import cleaning_up

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SOURCE_MARKER_FILE = "source.txt"


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> dict[str, str]:
    """Run the named `stages` on ``documents`` in order and return each stage's Parquet path.

    Results are written under `output_dir`, which must be on storage shared by the executors and
    supports one `data_dir` and one job at a time. A stage is skipped if it has already completed
    there with the same name and upstream output. Changes to the documents or code are not
    detected, so use a new `output_dir` when either changes.
    """
    output_folder = Folder(spark, output_dir)
    _ensure_same_source(output_folder, data_dir.rstrip("/"))
    docs = read_documents(spark, data_dir)
    upstream_name = "documents"
    stage_paths = {}
    for name, stage in stages:
        marker = f"{name}.after.{upstream_name}.done"
        if not output_folder.has(marker):
            attempt_folder = TempFolder(spark, output_dir, name)
            with cleaning_up(spark):
                stage(spark, docs, data_dir).write.parquet(
                    attempt_folder.path, compression="zstd"
                )
            output_folder.publish_text(marker, PurePosixPath(attempt_folder.path).name)
        upstream_name = output_folder.read_text(marker)
        stage_paths[name] = f"{output_folder.path}/{upstream_name}"
        docs = spark.read.parquet(stage_paths[name])
    return stage_paths


def _ensure_same_source(output_folder: Folder, data_dir: str) -> None:
    if not output_folder.has(_SOURCE_MARKER_FILE):
        output_folder.publish_text(_SOURCE_MARKER_FILE, data_dir)
    if (source := output_folder.read_text(_SOURCE_MARKER_FILE)) != data_dir:
        raise ValueError(
            f"{output_folder.path} holds results for {source}, not for {data_dir}"
        )
