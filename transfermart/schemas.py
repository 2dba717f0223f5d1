"""Schemas and keys of the tables that the library reads.

Timestamps are ``timestamp_ntz`` in UTC. The feeds do not guarantee unique keys, so every job
specifies how it handles duplicates.
"""

TRANSFER_KEY = ("blockchain", "transaction_hash", "event_index")
TOKEN_KEY = ("blockchain", "token_address")
PRICE_KEY = (*TOKEN_KEY, "timestamp")

TOKEN_TRANSFERS = """
    blockchain string NOT NULL COMMENT 'Chain on which the transfer happened',
    from_address string COMMENT 'Sender or the zero address for a mint',
    to_address string COMMENT 'Receiver or the zero address for a burn',
    token_address string NOT NULL COMMENT 'Contract of the token in the case it was received in',
    raw_amount double COMMENT 'Base units moved',
    transaction_hash string NOT NULL COMMENT 'Hash of the transaction that holds the transfer',
    event_index bigint NOT NULL COMMENT 'Position of its log',
    block_timestamp timestamp_ntz COMMENT 'UTC time of arrival that stands in for block time',
    block_number double COMMENT 'Height of its block',
    block_hash string COMMENT 'Hash of its block',
    inserted_at timestamp_ntz NOT NULL COMMENT 'When this copy was committed'
"""

TOKEN_PRICES = """
    blockchain string NOT NULL COMMENT 'Chain of the token',
    token_address string NOT NULL COMMENT 'Contract of the token as it was asked for',
    timestamp timestamp_ntz NOT NULL COMMENT 'UTC time that the provider gives for the quote',
    usd_price double COMMENT 'Price of one whole token in US dollars',
    inserted_at timestamp_ntz COMMENT 'When the quote was committed if that is known'
"""

ASSET_METADATA = """
    id string NOT NULL COMMENT 'Name of the asset at the provider and the same on all chains',
    symbol string NOT NULL COMMENT 'Ticker symbol that other assets may share',
    name string NOT NULL COMMENT 'Full name for display',
    blockchain string NOT NULL COMMENT 'Chain of the token',
    token_address string NOT NULL COMMENT 'Contract of the token as it was entered',
    decimals int NOT NULL COMMENT 'One whole token is ten to this power in base units',
    provider string NOT NULL COMMENT 'Price provider that lists the token'
"""

BLOCK_HEADERS = """
    blockchain string NOT NULL,
    block_number bigint NOT NULL,
    block_hash string NOT NULL,
    block_timestamp timestamp_ntz NOT NULL
"""

LOG_MESSAGES = (
    "message_id bigint NOT NULL, received_at timestamp_ntz NOT NULL, message string"
)

PRICE_RESPONSES = """
    response_id bigint NOT NULL,
    requested_at timestamp_ntz NOT NULL,
    blockchain string NOT NULL,
    token_address string NOT NULL,
    http_status int,
    body string
"""

ARCHIVE_FILE = """
    address string,
    block_number bigint,
    block_timestamp timestamp_ntz,
    log_index bigint,
    transaction_hash string,
    data string,
    topics array<string>
"""

STAGED_LOGS = f"file_name string NOT NULL, {ARCHIVE_FILE}"

ASSET_CSV_LINES = "line_id bigint NOT NULL, delivered_on date NOT NULL, line string"

PRICE_CSV_LINES = "line_id bigint NOT NULL, provider string NOT NULL, line string"

ADDRESS_LABELS = "address string NOT NULL, kind string, watched boolean"

OPENING_BALANCES = """
    blockchain string NOT NULL,
    token_address string NOT NULL,
    holder string NOT NULL,
    raw_amount double,
    usd_price double
"""

TRANSFER_REVIEWS = """
    blockchain string NOT NULL,
    transaction_hash string NOT NULL,
    event_index bigint NOT NULL,
    suspicious boolean
"""

SOURCE_SCHEMAS = {
    "token_transfers": TOKEN_TRANSFERS,
    "token_prices": TOKEN_PRICES,
    "asset_metadata": ASSET_METADATA,
    "block_headers": BLOCK_HEADERS,
    "log_messages": LOG_MESSAGES,
    "price_responses": PRICE_RESPONSES,
    "staged_logs": STAGED_LOGS,
    "asset_csv_lines": ASSET_CSV_LINES,
    "price_csv_lines": PRICE_CSV_LINES,
    "address_labels": ADDRESS_LABELS,
    "opening_balances": OPENING_BALANCES,
    "transfer_reviews": TRANSFER_REVIEWS,
}

# The minimal event schema needed for deduplication and valuation.
EVENTS_TO_VALUE = """
    blockchain string,
    transaction_hash string,
    event_index bigint,
    block_timestamp timestamp_ntz,
    token_address string,
    raw_amount double,
    inserted_at timestamp_ntz
"""

# The business columns of a transfer, excluding the ingestion timestamp.
TRANSFER_COLUMNS = (
    "blockchain",
    "from_address",
    "to_address",
    "token_address",
    "raw_amount",
    "transaction_hash",
    "event_index",
    "block_timestamp",
    "block_number",
    "block_hash",
)

# The published columns of a quote joined with its token metadata.
PRICE_VIEW_COLUMNS = (
    *TOKEN_KEY,
    "symbol",
    "timestamp",
    "usd_price",
    "decimals",
    "inserted_at",
)

# The published columns of an enriched transfer.
ENRICHED_COLUMNS = (
    "blockchain",
    "block_timestamp",
    "block_number",
    "block_hash",
    "transaction_hash",
    "event_index",
    "from_address",
    "to_address",
    "token_address",
    "raw_amount",
    "amount",
    "amount_usd",
)


def select_column_ddl(ddl: str, *names: str) -> str:
    """Return the DDL for the named columns, in that order. `ddl` must have one column per line."""
    definitions = {
        line.split()[0]: line.strip(" ,") for line in ddl.splitlines() if line.strip()
    }
    return ",\n".join(definitions[name] for name in names)
