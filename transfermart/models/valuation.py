"""Enrich events with token amounts and USD values.

Quotes and metadata are deduplicated to one row per join key before they are joined to events, so
duplicates never cause join fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from transfermart.functions.clock import clock_hour
from transfermart.functions.money import token_amount, usd_value
from transfermart.models.events import lower_addresses
from transfermart.models.prices import TOKEN_HOUR, hourly_prices, quote, with_decimals
from transfermart.operators.clustering import clustered_lookup
from transfermart.operators.joins import lookup
from transfermart.operators.timeline import as_of_join
from transfermart.storage.scratch import Scratch
from transfermart.storage.table import Table

# Event columns required for valuation, in addition to the key and timestamp.
VALUATION_INPUTS = ("token_address", "raw_amount")


@dataclass(frozen=True)
class Leniency:
    """Options that reduce the number of null amounts.

    With `any_case`, all addresses are lower-cased before joining. With
    `decimals_from_metadata`, ``amount`` is computed even if the event's hour has no quote.
    """

    any_case: bool = False
    decimals_from_metadata: bool = False

    @classmethod
    def of(cls, enriched: Table) -> Self:
        """Return the options a stored table was built with, or strict defaults for a new table."""
        return cls(**enriched.stored_spec.options)


STRICT = Leniency()
LENIENT = Leniency(any_case=True, decimals_from_metadata=True)


def value_at_hour(
    events: DataFrame,
    prices: DataFrame,
    metadata: DataFrame,
    leniency: Leniency = STRICT,
    scratch: Scratch | None = None,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Add ``usd_price``, ``amount`` and ``amount_usd`` from the latest quote in the event's hour.

    In strict mode, decimals are joined via the quote, so both amounts are null if it is missing.

    With `scratch`, the events are shuffled once and returned clustered by time, ready to write.
    This requires counting the events, or `copies` (the rows before deduplication) if given.
    """
    copies = events if copies is None else copies
    if leniency.any_case:
        events, copies, prices, metadata = map(
            lower_addresses, (events, copies, prices, metadata)
        )
    events_with_hour = with_hour(events)
    quotes = hourly_prices(prices).drop("quoted_at")

    def with_price(df: DataFrame) -> DataFrame:
        if leniency.decimals_from_metadata:
            return with_decimals(lookup(df, quotes, TOKEN_HOUR), metadata)
        return lookup(df, with_decimals(quotes, metadata), TOKEN_HOUR)

    if scratch is None:
        priced = with_price(events_with_hour)
    else:
        priced = clustered_lookup(
            events_with_hour, with_price, TOKEN_HOUR, with_hour(copies), scratch
        )
    return with_amounts(priced).select(
        *events.columns, "usd_price", "amount", "amount_usd"
    )


def value_as_of(
    events: DataFrame,
    prices: DataFrame,
    metadata: DataFrame,
    cutoff: Column,
    scratch: Scratch,
    copies: DataFrame | None = None,
) -> DataFrame:
    """Value events like `value_at_hour`, using only quotes committed by each event's `cutoff`.

    Quotes with a null commit time are treated as always available. Also adds ``quoted_at``.

    If `copies` (the rows before deduplication) is given, the quote is looked up once per distinct
    token, hour and cutoff, and the events are returned clustered by time.
    """
    events, prices = with_hour(events), prices.withColumn(
        "hour", clock_hour("timestamp")
    )

    def with_quote(df: DataFrame, deadline: Column) -> DataFrame:
        return with_quote_as_of(
            df, prices, metadata, TOKEN_HOUR, "inserted_at", deadline, scratch
        )

    if copies is None:
        quoted = with_quote(events, cutoff)
    else:
        facts, sizing_df = (
            df.withColumn("known_by", cutoff) for df in (events, with_hour(copies))
        )
        enrich = partial(with_quote, deadline=col("known_by"))
        keys = (*TOKEN_HOUR, "known_by")
        quoted = clustered_lookup(facts, enrich, keys, sizing_df, scratch).drop(
            "known_by"
        )
    priced = quoted.select("*", "quote.quoted_at", "quote.usd_price", "quote.decimals")
    return with_amounts(priced).drop("hour", "quote", "decimals")


def with_quote_as_of(
    events: DataFrame,
    prices: DataFrame,
    metadata: DataFrame,
    keys: Sequence[str],
    time: str,
    deadline: Column,
    scratch: Scratch,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add the latest ``quote`` matching each event's `keys` with `time` at or before `deadline`.

    The quote struct includes the token's ``decimals``. For `census`, see `as_of_join`.
    """
    latest_quotes = prices.groupBy(*keys, time).agg(F.max(quote()).alias("quote"))
    return as_of_join(
        events,
        with_decimals(latest_quotes, metadata),
        keys,
        at=deadline,
        known_from=col(time),
        value=col("quote").withField("decimals", col("decimals")),
        name="quote",
        scratch=scratch,
        census=census,
    )


def with_hour(events: DataFrame) -> DataFrame:
    """Add the clock ``hour`` of each event."""
    return events.withColumn("hour", clock_hour("block_timestamp"))


def with_amounts(priced: DataFrame) -> DataFrame:
    """Add ``amount`` and ``amount_usd`` to rows that have a raw amount, a price and decimals."""
    return priced.withColumns({"amount": token_amount(), "amount_usd": usd_value()})
