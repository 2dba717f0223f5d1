"""Replay stored rows into a streaming job's input directories.

Used to backfill a new streaming table or to test a job. Rows are written unchanged, in arrival
order, and the job is restarted from its checkpoint after each wave.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from transfermart.functions.clock import timestamp_literal
from transfermart.sources.stage import write_staged_logs

DEFAULT_WAVES = 2


class Feed(NamedTuple):
    """A DataFrame to replay, its arrival timestamp column, and the directory to write it to."""

    rows: DataFrame
    arrival: str
    inbox: str


def write_feeds_in_waves(*feeds: Feed, waves: int = DEFAULT_WAVES) -> Iterator[int]:
    """Write the feeds in shared, equal-length time intervals, yielding the wave index after each.

    Rows with a null arrival time are written in the first wave.
    """
    arrival_dfs = (feed.rows.select(col(feed.arrival).alias("at")) for feed in feeds)
    min_ts, max_ts = (
        reduce(DataFrame.union, arrival_dfs).agg(F.min("at"), F.max("at")).first()
    )
    boundaries = (
        [min_ts + (max_ts - min_ts) / waves * wave for wave in range(1, waves)]
        if min_ts
        else []
    )
    for wave, (start, end) in enumerate(pairwise([None, *boundaries, None])):
        for df, arrival_col, input_dir in feeds:
            if start:
                df = df.filter(col(arrival_col) >= timestamp_literal(start))
            if end:
                df = df.filter(
                    col(arrival_col).isNull()
                    | (col(arrival_col) < timestamp_literal(end))
                )
            df.write.parquet(f"{input_dir}/wave-{wave:04d}")
        yield wave


def stage_logs_in_waves(
    staged_logs: DataFrame, stage_dir: str, waves: int = DEFAULT_WAVES
) -> Iterator[int]:
    """Stage all older files in one wave, then the latest ``waves - 1`` files in one wave each."""
    file_name = col("file_name")
    latest_files = (
        staged_logs.select(file_name)
        .distinct()
        .orderBy(file_name.desc())
        .take(waves - 1)
    )
    boundaries = [row.file_name for row in reversed(latest_files)]
    write_staged_logs(
        staged_logs.filter(file_name < boundaries[0]) if boundaries else staged_logs,
        stage_dir,
    )
    yield 0
    for wave, boundary in enumerate(boundaries, start=1):
        write_staged_logs(staged_logs.filter(file_name == boundary), stage_dir)
        yield wave
