"""Realised gains using FIFO lot matching.

Instead of maintaining a queue of lots, each holder's lots and disposals are mapped to ranges of
cumulative quantity in base units. Under FIFO, a disposal consumes the lots whose ranges it overlaps.
The ranges come from running totals, so they scale to any number of transfers per holder. Range
bounds are exact wide integers, so a one-unit lot is still matched after a lot of 10^77 units.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from transfermart.functions import wide
from transfermart.functions.clock import timestamp_literal
from transfermart.functions.logs import ZERO_ADDRESS
from transfermart.functions.money import token_amount
from transfermart.models.events import PARTIES, lower_addresses, explode_parties
from transfermart.models.history import History, read_valued_events
from transfermart.models.prices import with_decimals
from transfermart.operators.parse_once import with_parsed
from transfermart.operators.pick import keep_last
from transfermart.operators.timeline import Timeline, greatest, total
from transfermart.sources.tables import read_source
from transfermart.storage.scratch import Scratch

_HOLDING_KEY = ("blockchain", "token_address", "holder")
_LEG_ORDER = ("block_timestamp", "event_index", "transaction_hash")


def compute_fifo_gains(
    valued_events: DataFrame, opening_lots: DataFrame | None = None
) -> DataFrame:
    """Compute FIFO realised gains for each token and holder with at least one disposal.

    Incoming transfers are acquisitions and outgoing transfers are disposals, both valued at the
    hourly USD price. Quantities are in base units. ``disposed`` splits into ``matched`` (lot and
    disposal both have a price), ``unpriced`` (either price is missing) and ``uncovered`` (exceeds
    the holder's known balance). ``proceeds_usd``, ``cost_usd`` and ``gain_usd`` cover only the
    matched quantity. ``skipped_count`` counts transfers with no timestamp or amount.
    `opening_lots` is the output of `build_opening_lots`.
    """
    scratch = Scratch(valued_events.sparkSession)
    legs = _build_legs(valued_events)
    if opening_lots is not None:
        legs = legs.unionByName(opening_lots, allowMissingColumns=True)
    ranges = scratch.pin(_assign_fifo_ranges(scratch.pin(legs), scratch))
    is_disposal = col("is_disposal")
    nonempty_range = when(col("end") > col("start"), struct("end", "unit_usd"))
    timeline = Timeline.of(
        ranges, _HOLDING_KEY, ["start", "is_disposal", "tiebreak"], scratch
    )
    matches = timeline.with_preceding(
        last_lot=greatest(when(~is_disposal, nonempty_range)),
        last_disposal=greatest(when(is_disposal, nonempty_range)),
    ).to_frame()

    # Each overlapping lot and disposal pair is matched once, on the row whose range starts later.
    other = when(is_disposal, col("last_lot")).otherwise(col("last_disposal"))
    matches = with_parsed(
        matches, "shared_end", when(other.isNotNull(), least("end", other["end"]))
    )
    matches = with_parsed(
        matches, "overlap", wide.saturating_subtract("shared_end", "start")
    )
    overlap = wide.to_double("overlap")
    own_price = col("unit_usd")
    other_price = other["unit_usd"]
    is_priced = own_price.isNotNull() & other_price.isNotNull()
    sell_price = when(is_disposal, own_price).otherwise(other_price)
    buy_price = when(is_disposal, other_price).otherwise(own_price)
    gains = matches.groupBy(*_HOLDING_KEY).agg(
        count_if(is_disposal).alias("disposal_count"),
        count_if(isnull("quantity")).alias("skipped_count"),
        _sum_where(is_disposal, col("quantity")).alias("disposed"),
        _sum_where(is_priced, overlap).alias("matched"),
        _sum_where(~is_priced, overlap).alias("unpriced"),
        _sum_where(is_disposal, wide.to_double("lacking")).alias("uncovered"),
        _sum_where(is_priced, overlap * sell_price).alias("proceeds_usd"),
        _sum_where(is_priced, overlap * buy_price).alias("cost_usd"),
        _sum_where(is_priced, overlap * (sell_price - buy_price)).alias("gain_usd"),
    )
    return gains.filter(col("disposal_count") > 0)


def build_opening_lots(balances: DataFrame, metadata: DataFrame) -> DataFrame:
    """Convert each positive opening balance to a lot at its average price, predating all transfers.

    Addresses are matched case-insensitively. Holdings are deduplicated by keeping the highest
    amount, with ties broken by the highest price.
    """
    normalised = lower_addresses(balances).withColumn("holder", lower("holder"))
    holdings = keep_last(
        normalised.filter(col("raw_amount") > 0),
        _HOLDING_KEY,
        ["raw_amount", "usd_price"],
    )
    return with_decimals(holdings, lower_addresses(metadata)).select(
        *_HOLDING_KEY,
        timestamp_literal(datetime.min).alias("block_timestamp"),
        lit(False).alias("is_disposal"),
        wide.of("raw_amount").alias("quantity"),
        token_amount("usd_price").alias("unit_usd"),
    )


def _build_legs(valued_events: DataFrame) -> DataFrame:
    """Split transfers into acquisitions and disposals, excluding zero amounts and self-transfers."""
    amount = col("raw_amount")
    legs = explode_parties(valued_events.filter(amount.isNull() | (amount > 0))).filter(
        (col("address") != ZERO_ADDRESS)
        & ~col("address").eqNullSafe(col("counterparty"))
    )
    return legs.select(
        "blockchain",
        lower("token_address").alias("token_address"),
        col("address").alias("holder"),
        *_LEG_ORDER,
        col("sends").alias("is_disposal"),
        when(isnotnull("block_timestamp"), wide.of(amount)).alias("quantity"),
        try_divide("amount_usd", amount).alias("unit_usd"),
    )


def _assign_fifo_ranges(legs: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each leg a cumulative quantity range, ``start`` to ``end``, within its holding.

    A disposal's range is capped at the total quantity acquired before it. The excess, ``lacking``,
    adds to the holding's shortfall, which is never matched against later lots.
    """
    is_disposal = col("is_disposal")
    side_conditions = {"acquired": ~is_disposal, "disposed": is_disposal}
    limb_totals = {
        f"{side}_{limb}": total(when(condition, col("quantity")[limb]))
        for side, condition in side_conditions.items()
        for limb in wide.LIMBS
    }

    def with_totals(df: DataFrame) -> DataFrame:
        totals = {
            x: wide.from_limbs(col(f"{x}_{limb}") for limb in wide.LIMBS)
            for x in side_conditions
        }
        return _add_dependent_columns(
            df,
            **totals,
            size=coalesce("quantity", wide.zero()),
            demanded=wide.add("disposed", "size"),
            deficit=when(is_disposal, wide.saturating_subtract("demanded", "acquired")),
        ).drop(*limb_totals)

    timeline = Timeline.of(legs, _HOLDING_KEY, _LEG_ORDER, scratch).with_preceding(
        **limb_totals
    )
    running_totals = (
        timeline.transform(with_totals)
        .with_preceding(shortfall=greatest("deficit"))
        .to_frame()
    )
    ranges = _add_dependent_columns(
        running_totals,
        shortfall=coalesce("shortfall", wide.zero()),
        consumed=when(is_disposal, wide.saturating_subtract("disposed", "shortfall")),
        start=coalesce("consumed", "acquired"),
        reach=wide.add("start", "size"),
    )
    return ranges.select(
        *_HOLDING_KEY,
        "is_disposal",
        "unit_usd",
        "start",
        when(is_disposal, least("reach", "acquired"))
        .otherwise(col("reach"))
        .alias("end"),
        wide.to_double("quantity").alias("quantity"),
        wide.saturating_subtract("deficit", "shortfall").alias("lacking"),
        xxhash64(*_LEG_ORDER).alias("tiebreak"),
    )


def _add_dependent_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns in order, evaluating each once. Later columns may reference earlier ones."""
    for name, column in columns.items():
        df = with_parsed(df, name, column)
    return df


def _sum_where(condition: Column, quantity: Column) -> Column:
    return zeroifnull(F.sum(when(condition, quantity)))


def realized_gains_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised USD gains per holder and token using FIFO lot matching."""
    return compute_fifo_gains(read_valued_events(spark, data_dir, *PARTIES))


def gains_from_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised USD gains, treating each holder's opening balance as its oldest lot."""
    history = History.read(spark, data_dir)
    lots = build_opening_lots(
        read_source(spark, data_dir, "opening_balances"), history.metadata
    )
    return compute_fifo_gains(history.valued_events(*PARTIES), lots)
