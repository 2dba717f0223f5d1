"""Specifications of the tables shared by multiple jobs."""

from transfermart import schemas
from transfermart.storage.versions import TableSpec

# Rows ingested from the feeds record their source message or response ID; other rows have none.
RAW_TRANSFERS = TableSpec(
    "token_transfers",
    f"{schemas.TOKEN_TRANSFERS}, message_id bigint COMMENT 'Log message that it came in'",
    key=schemas.TRANSFER_KEY,
    time_column="block_timestamp",
    description="Transfers as they were received, repeats included",
)

PRICES = TableSpec(
    "token_prices",
    f"{schemas.TOKEN_PRICES}, response_id bigint COMMENT 'Response that it came in'",
    key=schemas.PRICE_KEY,
    time_column="timestamp",
    description="USD quotes as they were polled or delivered, repeats included",
)

METADATA = TableSpec(
    "asset_metadata",
    schemas.ASSET_METADATA,
    key=schemas.TOKEN_KEY,
    description="Facts about each token, and the list of tokens that are tracked",
)

TRANSFER_VIEW = TableSpec(
    "transfer_view",
    schemas.select_column_ddl(schemas.TOKEN_TRANSFERS, *schemas.TRANSFER_COLUMNS),
    description="Every raw transfer without the bookkeeping of its commit",
    depends_on=(RAW_TRANSFERS.name,),
)

PRICE_VIEW = TableSpec(
    "price_view",
    schemas.select_column_ddl(
        schemas.ASSET_METADATA + schemas.TOKEN_PRICES, *schemas.PRICE_VIEW_COLUMNS
    ),
    description="Every quote with the symbol and decimals of its token",
    depends_on=(METADATA.name, PRICES.name),
)

# Deduplicated transfers: one row per event.
EVENTS = TableSpec(
    "transfer_events",
    schemas.TOKEN_TRANSFERS,
    key=schemas.TRANSFER_KEY,
    time_column="block_timestamp",
    hashed=True,
)

# In addition to the published columns, each row stores its commit time and the price applied, so
# that a late-arriving duplicate with an earlier commit time or an updated price can be detected.
ENRICHED = TableSpec(
    "enriched_transfers",
    """
    blockchain string COMMENT 'Chain on which the transfer happened',
    block_timestamp timestamp_ntz COMMENT 'UTC time of arrival, standing in for block time',
    block_number double COMMENT 'Height of its block',
    block_hash string COMMENT 'Hash of its block',
    transaction_hash string COMMENT 'Hash of its transaction, which may hold other transfers',
    event_index bigint COMMENT 'Position of its log',
    from_address string COMMENT 'Sender, or the zero address for a mint',
    to_address string COMMENT 'Receiver, or the zero address for a burn',
    token_address string COMMENT 'Contract of the token, in the case it was received in',
    raw_amount double COMMENT 'Base units moved',
    amount double COMMENT 'Whole tokens moved, null without a quote in the hour or metadata',
    amount_usd double COMMENT 'Worth of the amount at usd_price',
    usd_price double COMMENT 'Last quote for one whole token in the same clock hour',
    inserted_at timestamp_ntz COMMENT 'When the copy that counts was committed'
    """,
    key=schemas.TRANSFER_KEY,
    time_column="block_timestamp",
    slots_per_day=2,
    hashed=True,
    description="One row per transfer, with its amount and its value in US dollars",
    depends_on=(PRICE_VIEW.name, TRANSFER_VIEW.name),
)

REJECTED_MESSAGES = TableSpec(
    "rejected_messages",
    "message_id bigint, received_at timestamp_ntz, reason string, message string",
    key=("message_id",),
    time_column="received_at",
)

SKIPPED_RESPONSES = TableSpec(
    "skipped_responses",
    """
    response_id bigint,
    blockchain string,
    token_address string,
    requested_at timestamp_ntz,
    reason string
    """,
    key=("response_id",),
    time_column="requested_at",
)

ARCHIVE_TRANSFERS = TableSpec(
    "archive_transfers",
    """
    contract_address string,
    block_number bigint,
    block_timestamp timestamp_ntz,
    event_index bigint,
    transaction_hash string,
    token_amount decimal(38,0)
    """,
    key=("transaction_hash", "event_index"),
    time_column="block_timestamp",
    hashed=True,
)

QUARANTINED_LOGS = TableSpec("set_aside_logs", f"{schemas.STAGED_LOGS}, reason string")
