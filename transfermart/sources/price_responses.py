"""Parse the price service's responses into quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    is_variant_null,
    lit,
    lower,
    map_values,
    size,
    struct,
    transform_values,
    try_element_at,
    try_variant_get,
    when,
)

from transfermart.functions.clock import from_unix_seconds, whole_second
from transfermart.functions.text_formats import (
    finite_or_null,
    parse_strict_json,
    json_integer,
    parse_json_object,
    json_number,
)
from transfermart.operators.parse_once import with_parsed

# A response body maps token addresses to their quotes.
BODY_SCHEMA = "map<string, struct<usd: double, last_updated_at: bigint>>"

FIRST_ERROR_STATUS = 400

# The Unix time of 9999-12-31 23:59:59, the maximum supported timestamp.
MAX_UNIX_SECONDS = 253_402_300_799


def judge_responses(responses: DataFrame) -> DataFrame:
    """Validate each response, adding its ``usd_price`` and ``quoted_at`` or a skip ``reason``.

    The body is keyed by lowercase token address. If that entry is missing or null, fall back to the
    first entry: each request is for a single token, so the key is just formatted differently.
    """
    is_success = coalesce(col("http_status") < FIRST_ERROR_STATUS, lit(False))
    body = when(is_success, col("body"))
    entries = coalesce(
        parse_strict_json(body, BODY_SCHEMA),
        transform_values(parse_json_object(body), _parse_entry_permissive),
    )
    matching_entry = try_element_at("entries", lower("token_address"))
    entry = coalesce(matching_entry, get(map_values("entries"), 0))
    parsed = with_parsed(with_parsed(responses, "entries", entries), "entry", entry)

    usd = col("entry.usd")
    seconds = col("entry.last_updated_at")
    is_complete = finite_or_null(usd).isNotNull() & seconds.between(
        0, MAX_UNIX_SECONDS
    ).eqNullSafe(True)
    reason = (
        when(~is_success, "request_failed")
        .when(col("entries").isNull(), "bad_body")
        .when(size("entries") == 0, "empty")
        .when(~is_complete, "incomplete")
    )
    return parsed.select(
        "response_id",
        "blockchain",
        "token_address",
        "requested_at",
        when(is_complete, usd).alias("usd_price"),
        when(is_complete, from_unix_seconds(seconds)).alias("quoted_at"),
        reason.alias("reason"),
    )


def _parse_entry_permissive(_address: Column, entry: Column) -> Column:
    """Parse an entry, nulling mistyped fields so one bad entry does not invalidate the body."""
    usd, seconds = (
        try_variant_get(entry, path, "variant")
        for path in ("$.usd", "$.last_updated_at")
    )
    parsed = struct(
        json_number(usd).alias("usd"), json_integer(seconds).alias("last_updated_at")
    )
    return when(~is_variant_null(entry), parsed)


def usable_quotes(judged: DataFrame) -> DataFrame:
    """Return one price table row per valid response, including retries and stale quotes."""
    return judged.filter(col("reason").isNull()).select(
        "blockchain",
        "token_address",
        col("quoted_at").alias("timestamp"),
        "usd_price",
        whole_second("requested_at").alias("inserted_at"),
        "response_id",
    )


def skipped_responses(judged: DataFrame) -> DataFrame:
    """Return the responses with no usable quote, each with its first matching skip reason."""
    skipped = judged.filter(col("reason").isNotNull())
    return skipped.select(
        "response_id", "blockchain", "token_address", "requested_at", "reason"
    )
