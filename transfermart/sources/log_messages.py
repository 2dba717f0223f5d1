"""Parse JSON messages from a node's log subscription into transfers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    timestamp_seconds,
    to_json,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)

from transfermart.functions import evaluate_once
from transfermart.functions.clock import EPOCH, timestamp_literal, whole_second
from transfermart.functions.hexadecimal import (
    LONG_DIGITS,
    WORD_DIGITS,
    hex_to_double,
    hex_to_long,
    is_hex,
)
from transfermart.functions.logs import (
    LOG_CHAIN,
    is_transfer,
    has_sender_and_receiver,
    topic_address,
)
from transfermart.functions.text_formats import parse_strict_json, parse_json_object
from transfermart.operators.parse_once import with_parsed
from transfermart.sources.tables import stream_files

# The schema of a log notification's ``params.result``. Other fields are ignored.
LOG_SCHEMA = """struct<
    address: string,
    topics: array<string>,
    data: string,
    blockNumber: string,
    transactionHash: string,
    blockHash: string,
    logIndex: string,
    removed: variant
>"""

MESSAGE_SCHEMA = f"struct<params: struct<result: {LOG_SCHEMA}>>"

_MAY_SHARE_ID = "may_share_id"


def stream_message_lines(
    spark: SparkSession, input_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream messages from text files, one per line, timestamped with their processing time.

    A stream cannot number lines, so identical lines in a file share an id until
    `with_distinct_ids` is applied.
    """
    since_epoch = current_timestamp() - timestamp_seconds(lit(0))
    return stream_files(spark, input_dir, "value string", "text", max_files).select(
        xxhash64("_metadata.file_path", "value").alias("message_id"),
        lit(True).alias(_MAY_SHARE_ID),
        (timestamp_literal(EPOCH) + since_epoch).alias("received_at"),
        col("value").alias("message"),
    )


def with_distinct_ids(batch: DataFrame) -> DataFrame:
    """Assign unique ids to a batch read from text files. Other sources already have unique ids."""
    if _MAY_SHARE_ID not in batch.columns:
        return batch
    return batch.withColumn(
        "message_id", xxhash64("message_id", monotonically_increasing_id())
    )


def judge_messages(messages: DataFrame) -> DataFrame:
    """Validate each message, adding its parsed ``log`` and a rejection ``reason`` (null if valid).

    Only rejected messages keep their raw text.
    """
    envelope = coalesce(
        parse_strict_json("message", MESSAGE_SCHEMA),
        evaluate_once(parse_json_object("message"), _parse_permissive),
    )
    parsed = with_parsed(messages, "envelope", envelope)
    log = col("envelope.params.result")
    reason = (
        when(col("envelope").isNull(), "bad_json")
        .when(log.isNull(), "not_event")
        .when(~has_sender_and_receiver(log["topics"]), "short_topics")
        .when(~is_transfer(log["topics"]), "other_event")
        .when(~is_hex(log["data"], WORD_DIGITS), "bad_amount")
        .when(~is_hex(log["blockNumber"], LONG_DIGITS), "bad_block_number")
        .when(~is_hex(log["logIndex"], LONG_DIGITS), "bad_log_index")
        .when(
            log["address"].isNull() | log["transactionHash"].isNull(), "missing_field"
        )
    )
    validated = parsed.withColumns({"log": log, "reason": reason}).drop("envelope")
    return validated.withColumn("message", when(isnotnull("reason"), col("message")))


def _parse_permissive(members: Column) -> Column:
    """Coerce a JSON object to the message schema, using null for fields that do not match."""
    log = try_variant_get(
        try_element_at(members, lit("params")), "$.result", LOG_SCHEMA
    )
    return when(
        members.isNotNull(), struct(struct(log.alias("result")).alias("params"))
    )


def rejected_messages(judged: DataFrame) -> DataFrame:
    """Return the rejected messages with their raw text and first matching rejection reason."""
    rejects = judged.filter(col("reason").isNotNull())
    return rejects.select("message_id", "received_at", "reason", "message")


def accepted_transfers(judged: DataFrame, *extra: Column) -> DataFrame:
    """Return one raw transfer per accepted message, including duplicate and removed logs.

    Logs have no block timestamp, so the arrival time is used instead.
    """
    log = col("log")
    return judged.filter(col("reason").isNull()).select(
        lit(LOG_CHAIN).alias("blockchain"),
        topic_address(get(log["topics"], 1)).alias("from_address"),
        topic_address(get(log["topics"], 2)).alias("to_address"),
        log["address"].alias("token_address"),
        hex_to_double(log["data"]).alias("raw_amount"),
        log["transactionHash"].alias("transaction_hash"),
        hex_to_long(log["logIndex"]).alias("event_index"),
        whole_second("received_at").alias("block_timestamp"),
        hex_to_long(log["blockNumber"]).cast("double").alias("block_number"),
        log["blockHash"].alias("block_hash"),
        col("received_at").alias("inserted_at"),
        "message_id",
        *extra,
    )


def is_removed_log() -> Column:
    """Return whether a parsed message marks its log as removed by a chain reorganisation."""
    return to_json(col("log.removed")).eqNullSafe("true")
