"""Deduplicate raw transfer rows into events.

The listener stores everything it receives, so an event can have duplicates with conflicting
values. The earliest record is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
)

from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.operators.hot_keys import split_duplicate_candidates
from transfermart.operators.pick import keep_first
from transfermart.schemas import TRANSFER_KEY
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch

EVENT_ORDER = ("block_timestamp", "inserted_at")
PARTIES = ("from_address", "to_address")
ADDRESSES = (*PARTIES, "token_address")


def earliest_copies(transfers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the earliest row per key, ordered by ``block_timestamp`` (nulls last), then commit time.

    If ``message_id`` is present, backfilled rows beat live feed rows on ``block_timestamp`` ties.
    """
    if "message_id" not in transfers.columns:
        return keep_first(transfers, keys, EVENT_ORDER)
    flagged = transfers.withColumn("is_live", isnotnull("message_id"))
    order_by = ("block_timestamp", "is_live", "inserted_at", "message_id")
    return keep_first(flagged, keys, order_by).drop("is_live")


def dedup_sort_key(transfers: DataFrame) -> Column:
    """Return the sort order of `earliest_copies` as a single comparable struct."""
    message_id = col("message_id") if "message_id" in transfers.columns else lit(None)
    return struct(
        isnull("block_timestamp").alias("timeless"),
        "block_timestamp",
        message_id.isNotNull().alias("is_live"),
        "inserted_at",
        message_id.cast("bigint").alias("message_id"),
    )


def transfer_events(
    transfers: DataFrame, *columns: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return the earliest record per event, with its key, timestamp and the given `columns`.

    With `scratch`, duplicate candidates are deduplicated eagerly and other rows skip the shuffle.
    """
    output_cols = list(dict.fromkeys([*TRANSFER_KEY, "block_timestamp", *columns]))
    input_cols = {*output_cols, *EVENT_ORDER, "message_id"}
    projected = transfers.select(
        [name for name in transfers.columns if name in input_cols]
    )
    if scratch is None:
        return earliest_copies(projected, TRANSFER_KEY).select(output_cols)
    candidates, unique = split_duplicate_candidates(projected, TRANSFER_KEY, scratch)
    return unique.unionByName(
        scratch.pin(earliest_copies(candidates, TRANSFER_KEY))
    ).select(output_cols)


def read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the source transfers and deduplicate them into events; see `transfer_events`."""
    return transfer_events(read_source(spark, data_dir, "token_transfers"), *columns)


def deduplicate_against_stored(
    incoming: DataFrame, stored: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the incoming events to upsert and the stored records they supersede.

    An event is upserted if it is new or sorts before its stored record. Superseded records include
    only the key and timestamp. `stored` is scanned once, for its key and sort columns only.
    """
    sort_key = dedup_sort_key(incoming)
    incoming_keys = incoming.select(*TRANSFER_KEY, sort_key.alias("challenger"))
    conflicts = scratch.pin(
        stored.join(incoming_keys, list(TRANSFER_KEY)).select(
            *TRANSFER_KEY,
            "block_timestamp",
            (sort_key <= col("challenger")).alias("stays")
        )
    )
    upserts = incoming.join(conflicts.filter("stays"), list(TRANSFER_KEY), "anti")
    return upserts, conflicts.filter("NOT stays").drop("stays")


def lower_addresses(rows: DataFrame) -> DataFrame:
    """Lowercase any address columns present, since case only encodes a checksum."""
    return rows.withColumns(
        {name: lower(name) for name in ADDRESSES if name in rows.columns}
    )


def is_peer_transfer() -> Column:
    """Return whether both (lowercased) parties are non-null and this is not a mint or burn."""
    return (col("from_address") != ZERO_ADDRESS) & (col("to_address") != ZERO_ADDRESS)


def explode_parties(events: DataFrame) -> DataFrame:
    """Explode each event into one row per non-null party, with lowercased ``address`` and
    ``counterparty`` columns and a ``sends`` flag."""
    sender, receiver = (lower(name) for name in PARTIES)

    def build_party(address: Column, counterparty: Column, is_sender: bool) -> Column:
        return struct(
            address.alias("address"),
            counterparty.alias("counterparty"),
            lit(is_sender).alias("sends"),
        )

    parties = inline(
        array(build_party(sender, receiver, True), build_party(receiver, sender, False))
    )
    return events.select("*", parties).drop(*PARTIES).filter(col("address").isNotNull())
