"""Identify the first arrival of each event in a stream of transfers.

``dropDuplicates`` keeps an arbitrary row when a batch contains duplicates, and shuffles all rows
for a key to one task. Instead, the stream keeps a running count per key, which is pre-aggregated
and holds no payload. A key is new in a batch if that batch accounts for its entire running count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    isnull,
    min_by,
    struct,
    when,
    xxhash64,
)

from transfermart.functions.clock import day_of
from transfermart.models.events import dedup_sort_key
from transfermart.schemas import TRANSFER_KEY

_COPY_COUNT_COLUMN = "copies_so_far"


def with_copy_counts(
    transfers: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Select the key, timestamps and `columns`, and union them with a running count per key.

    Per-key state, including any `extra_aggs`, is retained indefinitely.
    """
    selected_cols = dict.fromkeys(
        [*TRANSFER_KEY, "block_timestamp", "inserted_at", *columns]
    )
    events_df = transfers.select(*selected_cols)
    counts_df = events_df.groupBy(*TRANSFER_KEY).agg(
        count("*").alias(_COPY_COUNT_COLUMN), *extra_aggs
    )
    return events_df.unionByName(counts_df, allowMissingColumns=True)


def select_first_arrivals(batch_df: DataFrame) -> DataFrame:
    """Return the first committed row for each new key in a `with_copy_counts` batch."""
    payload_cols = [
        name
        for name in batch_df.columns
        if name not in (*TRANSFER_KEY, _COPY_COUNT_COLUMN)
    ]
    per_key_df = batch_df.groupBy(xxhash64(*TRANSFER_KEY), *TRANSFER_KEY).agg(
        min_by(struct(*payload_cols), "inserted_at").alias("first"),
        (count("inserted_at") >= F.max(_COPY_COUNT_COLUMN)).alias("is_new"),
    )
    return per_key_df.filter("is_new").select(*TRANSFER_KEY, "first.*")


def with_earliest_copy_state(transfers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Extend `with_copy_counts` to track each key's lowest sort key and all its event days."""
    min_sort_key = F.min(dedup_sort_key(transfers.drop("message_id"))).alias(
        "best_rank"
    )
    event_days = collect_set(struct(day_of("block_timestamp").alias("day"))).alias(
        "copy_days"
    )
    return with_copy_counts(transfers, columns, min_sort_key, event_days)


def select_earliest_copies(batch_df: DataFrame) -> DataFrame:
    """Return each key's earliest row so far, if it is in this `with_earliest_copy_state` batch.

    ``copy_days`` lists the days that may hold a duplicate from an earlier batch; null for new keys.
    """
    state_cols = (_COPY_COUNT_COLUMN, "best_rank", "copy_days")
    payload_cols = [
        name for name in batch_df.columns if name not in (*TRANSFER_KEY, *state_cols)
    ]
    sort_key = when(isnull(_COPY_COUNT_COLUMN), dedup_sort_key(batch_df))
    per_key_df = batch_df.groupBy(xxhash64(*TRANSFER_KEY), *TRANSFER_KEY).agg(
        min_by(struct(*payload_cols), sort_key).alias("earliest"),
        (F.min(sort_key) == F.min("best_rank")).alias("leads"),
        when(
            count(sort_key) < F.max(_COPY_COUNT_COLUMN), F.max("copy_days")["day"]
        ).alias("copy_days"),
    )
    return per_key_df.filter("leads").select(*TRANSFER_KEY, "earliest.*", "copy_days")
