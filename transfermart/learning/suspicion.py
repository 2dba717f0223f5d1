"""Compute an anomaly score for each transfer so analysts can review the most unusual first.

Each score component is a surprisal in nats: 0 for a typical transfer, increasing by 1 each time
the likelihood drops by a factor of e. The common unit lets components be summed and compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from transfermart.functions.clock import floor_to_minutes
from transfermart.models.events import lower_addresses
from transfermart.models.history import read_valued_events
from transfermart.operators.joins import lookup
from transfermart.schemas import TOKEN_KEY, TRANSFER_KEY
from transfermart.storage.scratch import Scratch

# Lower bound on the spread of log sizes, so a zero-variance history still tolerates some deviation.
MIN_SPREAD = 1.0

# Sizes are heavy-tailed, so they are modelled with a Student's t-distribution.
TAIL_DEGREES_OF_FREEDOM = 4

DAY_PARTS = 6
BURST_MINUTES = 10

# The interquartile range of a standard normal distribution.
_NORMAL_IQR = 1.349

_SENDER_KEY = ("blockchain", "from_address")


def score_transfers(valued_events: DataFrame) -> DataFrame:
    """Return each event's ``score``, its five components, and the largest as ``main_reason``.

    * ``size_for_token``: how far the amount exceeds the token's median transfer amount.
    * ``size_for_sender``: how far the USD value exceeds that of the sender's other transfers.
    * ``token_for_sender``: how rarely the sender uses this token relative to its other tokens.
    * ``time_for_sender``: how rarely the sender is active at this time of day.
    * ``burst_for_sender``: how far the sender's event count in this ten-minute bucket exceeds that
      of its other active buckets.

    A component is 0 if it cannot be computed because the price, sender or timestamp is missing.
    """
    events = Scratch(valued_events.sparkSession).pin(
        lower_addresses(valued_events).select(
            *TRANSFER_KEY,
            "block_timestamp",
            "from_address",
            "token_address",
            "amount_usd",
            log1p("raw_amount").alias("size"),
            log1p("amount_usd").alias("usd_size"),
            floor(hour("block_timestamp") * DAY_PARTS / 24)
            .cast("int")
            .alias("day_part"),
            floor_to_minutes("block_timestamp", BURST_MINUTES).alias("slot"),
        )
    )
    token_usage = events.groupBy(*_SENDER_KEY, "token_address").agg(
        count("*").alias("token_uses")
    )
    enriched = lookup(events, _build_token_profiles(events), TOKEN_KEY)
    enriched = lookup(
        enriched, token_usage, [*_SENDER_KEY, "token_address"], scatter_by=TRANSFER_KEY
    )
    enriched = lookup(
        enriched, _build_sender_profiles(events), _SENDER_KEY, scatter_by=TRANSFER_KEY
    )
    enriched = lookup(
        enriched,
        _compute_burst_ratios(events),
        [*_SENDER_KEY, "slot"],
        scatter_by=TRANSFER_KEY,
    )

    sent_count = col("sent")
    day_part_count = get("by_day_part", col("day_part"))
    components = {
        "size_for_token": _upper_tail_surprisal(
            col("size"), col("usual_size"), col("size_spread")
        ),
        "size_for_sender": _leave_one_out_surprisal(),
        "token_for_sender": ln(sent_count / col("tokens") / col("token_uses")),
        "time_for_sender": ln((sent_count / DAY_PARTS + 1) / (day_part_count + 1)),
        "burst_for_sender": ln("burst"),
    }
    scored = enriched.withColumns(
        {name: greatest(component, lit(0.0)) for name, component in components.items()}
    )
    score = sum(map(col, components))
    largest = greatest(
        *(struct(col(n).alias("part"), lit(n).alias("name")) for n in components)
    )
    return scored.select(
        *TRANSFER_KEY,
        "block_timestamp",
        "from_address",
        "token_address",
        "amount_usd",
        *components,
        score.alias("score"),
        when(score > 0, largest["name"]).alias("main_reason"),
    )


def _build_token_profiles(events: DataFrame) -> DataFrame:
    """Compute each token's median log size and IQR-based spread, both robust to outliers."""
    quartiles = percentile_approx("size", [0.25, 0.5, 0.75])
    return events.groupBy(*TOKEN_KEY).agg(
        quartiles[1].alias("usual_size"),
        ((quartiles[2] - quartiles[0]) / _NORMAL_IQR).alias("size_spread"),
    )


def _build_sender_profiles(events: DataFrame) -> DataFrame:
    usd_size = col("usd_size")
    day_part = col("day_part")
    return events.groupBy(*_SENDER_KEY).agg(
        count("*").alias("sent"),
        count_distinct("token_address").alias("tokens"),
        array(*(count_if(day_part == part) for part in range(DAY_PARTS))).alias(
            "by_day_part"
        ),
        count(usd_size).alias("priced"),
        F.sum(usd_size).alias("usd_sum"),
        F.sum(usd_size * usd_size).alias("usd_squares"),
    )


def _compute_burst_ratios(events: DataFrame) -> DataFrame:
    """Divide a sender's event count per time bucket by the mean of its other active buckets.

    The mean is smoothed with one extra bucket containing a single event. The window runs over
    aggregated counts, so even the busiest sender has only one row per bucket.
    """
    counts = events.groupBy(*_SENDER_KEY, "slot").count()
    sender_window = Window.partitionBy(*_SENDER_KEY)
    baseline = (F.sum("count").over(sender_window) - col("count") + 1) / count(
        "*"
    ).over(sender_window)
    return counts.select(*_SENDER_KEY, "slot", (col("count") / baseline).alias("burst"))


def _leave_one_out_surprisal() -> Column:
    """Return the USD size surprisal given the sender's other priced transfers (at least two)."""
    size = col("usd_size")
    num_others = when(col("priced") > 2, col("priced") - 1)
    mean = (col("usd_sum") - size) / num_others
    variance = (col("usd_squares") - size * size - num_others * mean * mean) / (
        num_others - 1
    )
    # Widen the spread for small samples to account for uncertainty in the estimated mean.
    spread = sqrt(greatest(variance, lit(MIN_SPREAD**2)) * (1 + 1 / num_others))
    return _upper_tail_surprisal(size, mean, spread)


def _upper_tail_surprisal(value: Column, baseline: Column, spread: Column) -> Column:
    """Return the surprisal of `value` if it exceeds `baseline`, otherwise null."""
    t_score = (value - baseline) / greatest(spread, lit(MIN_SPREAD))
    surprisal = (
        (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(t_score * t_score / TAIL_DEGREES_OF_FREEDOM)
    )
    return when(value > baseline, surprisal)


def suspicious_transfer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transfer by how anomalous it is for its sender, token and time."""
    return score_transfers(read_valued_events(spark, data_dir, "from_address"))
