"""Column expressions for decoding the topics of token contract event logs."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, right

from transfermart.functions import as_column

# Protocol constants: the first topic of every Transfer event, and the address used as the sender
# of mints and the receiver of burns.
TRANSFER_SIGNATURE = (
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef"
)
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# The blockchain covered by the log subscription and the archive.
LOG_CHAIN = "ethereum"


def is_transfer(topics: Column | str) -> Column:
    """Check whether the first topic is the Transfer signature; false if it is missing."""
    return get(topics, 0).eqNullSafe(TRANSFER_SIGNATURE)


def has_sender_and_receiver(topics: Column | str) -> Column:
    """Check whether the signature, sender and receiver topics are all non-null."""
    has_signature, has_sender, has_receiver = (
        get(topics, i).isNotNull() for i in range(3)
    )
    return has_signature & has_sender & has_receiver


def topic_address(topic: Column | str) -> Column:
    """Extract the address from the last 20 bytes of a 32-byte topic."""
    return concat(lit("0x"), right(as_column(topic), lit(40)))


def is_normalised_address(address: Column | str) -> Column:
    """Check whether `address` is ``0x`` followed by 40 lowercase hex digits; null for null."""
    return as_column(address).rlike(r"\A0x[0-9a-f]{40}\z")
