"""Test each report on a small synthetic dataset against hand-calculated results.

The cases cover ties, nulls and boundary values. By default, a transfer sends one whole token
(100 base units) from ``0xsender`` to ``0xreceiver``.
"""

import json
import math
from datetime import date

import pytest

from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables
from tests.rows import TOKEN, make_asset, at, make_price, make_transfer
from transfermart.catalog import get_all_queries
from transfermart.functions.logs import TRANSFER_SIGNATURE, ZERO_ADDRESS
from transfermart.sql_specs import list_sql_specs

ETH, OTHER = "ethereum", "0x" + "b" * 40
ANN, BOB, CY = ("0x" + digit * 40 for digit in "123")
FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))

EXAMPLES: dict[str, tuple[dict[str, list[dict]], list[tuple]]] = {}


def example(
    name: str, *expected: tuple, transfers=(), prices=(), **tables: list[dict]
) -> None:
    base = {
        "token_transfers": transfers,
        "token_prices": prices,
        "asset_metadata": [make_asset()],
    }
    EXAMPLES[name] = {
        table: list(rows) for table, rows in (base | tables).items()
    }, list(expected)


def make_payment(tx_hash: str, time: str | None, sender, receiver, **overrides) -> dict:
    return make_transfer(
        tx_hash, time, from_address=sender, to_address=receiver, **overrides
    )


def log(
    tx_hash: str, time: str | None, sender: str, receiver: str, amount: int, **overrides
):
    return {
        "file_name": "one",
        "address": TOKEN,
        "block_timestamp": time and at(time),
        "log_index": 0,
        "transaction_hash": tx_hash,
        "data": hex(amount),
        "topics": [TRANSFER_SIGNATURE, sender, receiver],
        **overrides,
    }


def make_block_header(number: int, time: str) -> dict:
    return dict(
        blockchain=ETH,
        block_number=number,
        block_hash="0xfinal",
        block_timestamp=at(time),
    )


# Two events worth $2 and $6 in one transaction, a later duplicate, one unpriced event and one
# event with a null timestamp.
TRADING_TABLES = {
    "transfers": [
        make_payment("a", "01 10:00", ANN, BOB),
        make_payment("a", "02 10:00", ANN, BOB),
        make_payment("a", "01 10:59:59", BOB, BOB, event_index=1, raw_amount=300.0),
        make_payment("b", "02 09:30", ANN, None),
        make_payment("c", None, ZERO_ADDRESS, CY),
    ],
    "prices": [make_price("01 10:30", 2.0)],
}
example(
    "daily_token_volume",
    (ETH, TOKEN, FIRST, 2, 2, 1, 8.0, 6.0),
    (ETH, TOKEN, SECOND, 1, 0, 1, 0.0, None),
    **TRADING_TABLES,
)
example(
    "volume_subtotals",
    ("chain_day", ETH, FIRST, 2, 1, 2, 8.0),
    ("chain_day", ETH, SECOND, 1, 1, 1, 0.0),
    ("day", None, FIRST, 2, 1, 2, 8.0),
    ("day", None, SECOND, 1, 1, 1, 0.0),
    ("chain", ETH, None, 3, 2, 2, 8.0),
    ("total", None, None, 3, 2, 2, 8.0),
    **TRADING_TABLES,
)
example(
    "transaction_summary",
    (ETH, "a", at("01 10:00"), 2, 0, 1, 2, 1, 8.0),
    (ETH, "b", at("02 09:30"), 1, 1, 1, 1, 0, 0.0),
    (ETH, "c", None, 1, 1, 1, 1, 1, 0.0),
    **TRADING_TABLES,
)
example(
    "address_usd_flows",
    (ETH, ANN, 2, 0, 2.0, 0.0, at("01 10:00"), at("02 09:30")),
    (ETH, BOB, 1, 2, 6.0, 8.0, at("01 10:00"), at("01 10:59:59")),
    (ETH, CY, 0, 1, 0.0, 0.0, None, None),
    (ETH, ZERO_ADDRESS, 1, 0, 0.0, 0.0, None, None),
    **TRADING_TABLES,
)
example(
    "address_retention",
    (ETH, FIRST, 0, 2, 2, 1.0),
    (ETH, FIRST, 1, 1, 2, 0.5),
    **TRADING_TABLES,
)
example(
    "address_kind_flows",
    (ETH, FIRST, "eoa", "unknown", 1, 2.0),
    (ETH, FIRST, "unknown", "unknown", 1, 6.0),
    (ETH, SECOND, "eoa", "unknown", 1, 0.0),
    (ETH, THIRD, "supply", "eoa", 1, 0.0),
    transfers=[
        *TRADING_TABLES["transfers"],
        make_payment("mint", "03 00:00", ZERO_ADDRESS, ANN),
    ],
    prices=TRADING_TABLES["prices"],
    address_labels=[
        dict(address=address, kind=kind)
        for address, kind in [(ANN, "eoa"), (BOB, "eoa"), (BOB, "dapp")]
    ],
)
example(
    "rolling_token_volume",
    (ETH, TOKEN, at("01 10:00"), 8.0, 8.0, 2),
    (ETH, TOKEN, at("02 09:00"), 0.0, 8.0, 3),
    (ETH, TOKEN, at("02 10:00"), 0.0, 0.0, 2),
    transfers=[*TRADING_TABLES["transfers"], make_transfer("a day on", "02 10:00")],
    prices=TRADING_TABLES["prices"],
)
example(
    "largest_daily_transfers",
    (ETH, FIRST, 1, "z", 0, TOKEN, None, BOB, 4.0),
    *((ETH, FIRST, n + 2, "a", n, TOKEN, ANN, BOB, 2.0) for n in range(9)),
    transfers=[
        *(make_payment("a", "01 10:00", ANN, BOB, event_index=n) for n in range(11)),
        make_payment("z", "01 10:00", None, BOB, raw_amount=200.0),
        make_transfer("unpriced", "01 11:00", raw_amount=1e9),
    ],
    prices=TRADING_TABLES["prices"],
)
example(
    "top_counterparties",
    (ETH, "hub", 1, "z", 1, 1, 4),
    (ETH, "hub", 2, "a", 1, 0, 4),
    (ETH, "hub", 3, "b", 1, 0, 4),
    (ETH, "z", 1, "hub", 1, 1, 1),
    *((ETH, address, 1, "hub", 0, 1, 1) for address in "abc"),
    transfers=[
        *(
            make_payment(str(dst), None, "HUB", dst)
            for dst in ("a", "b", "c", "z", "hub", None)
        ),
        make_payment("back", None, "z", "hub"),
    ],
)

# The first nightly load sets the watermark to 10:00. The second has events at the watermark, one
# hour before it, two hours before it (loaded through a later duplicate), and with a null timestamp.
NIGHTLY_LOAD_TRANSFERS = [
    make_transfer("first", "01 10:00"),
    *(
        make_transfer(tx_hash, time, inserted_at=at("02 09:00"))
        for tx_hash, time in dict(
            at="01 10:00", one="01 09:00", two="01 08:00", no=None
        ).items()
    ),
    make_transfer("two", "02 10:00", block_hash=None, raw_amount=1.0),
]
example(
    "incremental_missed_transfers",
    (ETH, "at", 0, at("02 09:00"), at("01 10:00"), at("01 10:00"), "at_mark"),
    (ETH, "one", 0, at("02 09:00"), at("01 09:00"), at("01 10:00"), "late"),
    (ETH, "no", 0, at("02 09:00"), None, at("01 10:00"), "no_timestamp"),
    transfers=NIGHTLY_LOAD_TRANSFERS,
)
example(
    "lookback_coverage",
    (ETH, 0, 5, 3, 0.6),
    (ETH, 1, 5, 2, 0.4),
    *((ETH, hours, 5, 1, 0.2) for hours in (6, 12, 24, 48, 96, 168)),
    transfers=NIGHTLY_LOAD_TRANSFERS,
)
example(
    "source_freshness",
    ("token_transfers", ETH, FIRST, 1, 0, 0, 0, at("01 10:00")),
    ("token_transfers", ETH, SECOND, 5, 3, 1, 25 * 3600, at("02 10:00")),
    ("token_prices", ETH, None, 1, 0, 0, None, at("01 05:00")),
    transfers=NIGHTLY_LOAD_TRANSFERS,
    prices=[make_price("01 05:00", 1.0, inserted_at=None)],
)
example(
    "duplicate_transfer_keys",
    (ETH, "two", 0, 3, 2, at("01 08:00"), at("02 10:00"), 1, 2),
    transfers=[*NIGHTLY_LOAD_TRANSFERS, NIGHTLY_LOAD_TRANSFERS[-1]],
)
example(
    "feed_outage_windows",
    (ETH, at("01 23:45"), at("02 00:00:00.5"), 900, 1),
    transfers=[
        make_transfer("a", time)
        for time in ("01 23:30", "01 23:45", "02 00:00:00.5", None)
    ],
    block_headers=[
        make_block_header(1, "01 23:45"),
        *[make_block_header(2, "02 00:00")] * 2,
        make_block_header(3, "02 00:01"),
    ],
)
example(
    "dead_block_report",
    (ETH, 1.0, "0xdead", "0xfinal", 2, 1),
    transfers=[
        *(
            make_transfer(tx_hash, "01 10:00", block_hash="0xdead")
            for tx_hash in ("lost", "lost", "back")
        ),
        make_transfer("back", "01 10:05", block_number=2.0),
        make_transfer("no hash", "01 10:00", block_hash=None),
    ],
    block_headers=[make_block_header(1, "01 10:00")],
)
example(
    "block_time_correction",
    (ETH, "moved", 0, at("01 10:59:59.9"), True, 1, 2.0),
    (ETH, "timed", 0, at("01 10:59:59.9"), True, None, 2.0),
    (ETH, "no header", 0, at("01 11:00"), False, None, None),
    transfers=[
        make_transfer("moved", "01 11:00"),
        make_transfer("timed", None),
        make_transfer("no header", "01 11:00", block_number=1.5),
    ],
    prices=TRADING_TABLES["prices"],
    block_headers=[make_block_header(1, "01 10:59:59.9")] * 2,
)

# The first hour has prices of 4, then 9 (revised to 1), then null. Two hours later the price is 3.
QUOTES = [
    make_price("01 10:05", 4.0),
    make_price("01 10:30", 9.0, inserted_at=None),
    make_price("01 10:30", 1.0),
    make_price("01 10:50", None),
    make_price("01 12:00", 3.0),
]
example(
    "hourly_token_price",
    (ETH, TOKEN, at("01 10:00"), at("01 10:50"), None, 4, 1.0, 9.0),
    (ETH, TOKEN, at("01 12:00"), at("01 12:00"), 3.0, 1, 3.0, 3.0),
    prices=QUOTES,
)
example(
    "daily_price_candles", (ETH, TOKEN, FIRST, 4.0, 4.0, 1.0, 3.0, 3), prices=QUOTES
)
example(
    "price_gap_fill",
    (ETH, TOKEN, at("01 10:00"), 1.0, 0),
    (ETH, TOKEN, at("01 11:00"), 1.0, 1),
    (ETH, TOKEN, at("01 12:00"), 3.0, 0),
    prices=QUOTES,
)
example(
    "price_volatility",
    (ETH, TOKEN, 3, 1, math.log(2), 0.5),
    prices=[*QUOTES, make_price("01 13:00", 1.5), make_price("01 14:00", 0.0)],
)
example(
    "ambiguous_price_transfers",
    (ETH, "a", 0, 3, 3, 1.0, 9.0),
    transfers=[make_transfer("a", "01 10:00"), make_transfer("b", "01 12:00")],
    prices=QUOTES,
)
example(
    "asof_price_enrichment",
    (ETH, "01 10:04", 0, at("01 10:04"), None, None, None),
    (ETH, "01 10:55", 0, at("01 10:55"), at("01 10:30"), 1.0, 1.0),
    (ETH, "02 12:00", 0, at("02 12:00"), at("01 12:00"), 3.0, 3.0),
    (ETH, "02 12:01", 0, at("02 12:01"), None, None, None),
    transfers=[
        make_transfer(time, time)
        for time in ("01 10:04", "01 10:55", "02 12:00", "02 12:01")
    ],
    prices=QUOTES,
)

UNVALUED_TRANSFERS = [
    make_transfer("null price", "01 10:00"),
    make_transfer("no quote", "01 11:00"),
    make_transfer("no amount", "01 11:30", raw_amount=None),
    make_transfer("valued", "01 12:00"),
    make_transfer("after", "01 13:00"),
    make_transfer("no time", None),
    make_transfer("other case", "01 12:00", token_address=TOKEN.upper()),
    make_transfer("unlisted", "01 12:00", token_address=OTHER),
]
example(
    "unpriced_transfer_causes",
    (ETH, TOKEN, "null_price", 1),
    (ETH, TOKEN, "no_quote_in_hour", 2),
    (ETH, TOKEN, "no_amount", 1),
    (ETH, TOKEN, "no_timestamp", 1),
    (ETH, TOKEN.upper(), "address_case", 1),
    (ETH, OTHER, "never_quoted", 1),
    transfers=UNVALUED_TRANSFERS,
    prices=QUOTES,
)
example(
    "missing_price_ranges",
    (ETH, TOKEN, at("01 10:00"), at("01 11:00"), 2, 2, 1),
    (ETH, TOKEN, at("01 13:00"), at("01 13:00"), 1, 1, 0),
    (ETH, TOKEN.upper(), at("01 12:00"), at("01 12:00"), 1, 0, 1),
    (ETH, OTHER, at("01 12:00"), at("01 12:00"), 1, 0, 1),
    transfers=UNVALUED_TRANSFERS,
    prices=QUOTES,
)
example(
    "case_insensitive_enrichment",
    (ETH, at("01 12:00"), 1.0, "0xfinal", "a", 0, "0xab", None, TOKEN, 100.0, 0.1, 0.3),
    (ETH, None, 1.0, "0xfinal", "b", 0, ANN, BOB, TOKEN, 100.0, 0.1, None),
    transfers=[
        make_payment("a", "01 12:00", "0xAB", None, token_address=TOKEN.upper()),
        make_payment("b", None, ANN, BOB),
    ],
    prices=QUOTES,
    asset_metadata=[make_asset(), make_asset(token_address=TOKEN.upper(), decimals=3)],
)
example(
    "point_in_time_enrichment",
    (ETH, "01 23:59", 0, at("01 23:59"), TOKEN, 100.0, None, None, None, None),
    (ETH, "02 00:00", 0, at("02 00:00"), TOKEN, 100.0, SECOND, 1, 10.0, 20.0),
    (ETH, "03 00:00", 0, at("03 00:00"), TOKEN, 100.0, THIRD, 2, None, None),
    transfers=[
        make_transfer(time, time) for time in ("01 23:59", "02 00:00", "03 00:00")
    ],
    prices=[make_price("01 23:00", 2.0), make_price("02 00:00", 2.0)],
    asset_csv_lines=[
        dict(line_id=n, delivered_on=day, line=f"gold,gld,Gold,{ETH},{TOKEN},{n},north")
        for n, day in [(1, SECOND), (2, THIRD)]
    ],
)
example(
    "price_spikes",
    (ETH, TOKEN, at("01 14:00"), 4.1, 2.0, 4),
    prices=[
        make_price(f"01 {hour}:00", x)
        for hour, x in enumerate([1.0, 9.0, 2.0, 4.0, 4.1], 10)
    ],
)
example(
    "cross_chain_price_spread",
    ("gold", at("01 10:00"), 3, 2.0, 3.0, "a", "c", 1.5),
    prices=[
        *(
            make_price("01 10:00", x, blockchain=chain)
            for chain, x in zip("bacd", (2.0, 2.0, 3.0, 0.0))
        ),
        make_price("01 11:00", 5.0, blockchain="a"),
    ],
    asset_metadata=[make_asset(blockchain=chain) for chain in "aabcd"],
)
example(
    "provider_price_consensus",
    (ETH, TOKEN, at("01 10:00"), 2, 2.0, 1.0, 3.0, True),
    price_csv_lines=[
        dict(
            line_id=n,
            provider=provider,
            line=f"{ETH},{TOKEN},2025-03-01 10:00:00,{usd}",
        )
        for n, (provider, usd) in enumerate(
            [("a", 7), ("a", 1), ("b", "3e0"), ("c", -1)]
        )
    ],
)
example(
    "price_poll_coverage",
    (ETH, TOKEN, True, 0, 0, 0, None),
    (ETH, OTHER, False, 3, 2, 1, at("01 00:59:59")),
    price_responses=[
        dict(
            response_id=n,
            blockchain=ETH,
            token_address=OTHER.upper(),
            http_status=status,
        )
        | {
            "body": json.dumps(
                {OTHER: {"usd": 1, "last_updated_at": 1_740_787_200 + n}}
            )
        }
        for n, status in [(0, 200), (3599, 399), (3600, 400)]
    ],
)
example(
    "token_decimals_audit",
    (ETH, "a", 2, 5, 1.0, 1.0, 0, False),
    (ETH, "b", 2, 5, 1.0, 1.0, 0, False),
    (ETH, "c", 14, 5, 1e-12, 1.0, -12, True),
    transfers=[
        make_transfer(f"{x}{n}", "01 10:00", token_address=x)
        for x in "abc"
        for n in range(5)
    ],
    prices=[make_price("01 10:00", 1.0, token_address=token) for token in "abc"],
    asset_metadata=[
        make_asset(token_address=x, decimals=n) for x, n in zip("abc", (2, 2, 14))
    ],
)

# 500 units are minted to Ann, who sends Bob 200 (duplicated across two files). Two days later
# she burns 100 and makes a self-transfer.
LEDGER_LOGS = [
    log("mint", "01 10:00", ZERO_ADDRESS, ANN, 500, block_number=7),
    log("gift", "01 11:00", ANN, BOB, 200),
    log("gift", "01 11:00", ANN, BOB, 200, file_name="two"),
    log("burn", "03 00:00", ANN, ZERO_ADDRESS, 100, file_name="two"),
    log("self", "03 00:00", ANN, ANN, 5, file_name="two"),
    log("timeless", None, ANN, BOB, 1, file_name="two"),
    log("other event", "01 10:00", ANN, BOB, 1, topics=[], log_index=None),
]
example(
    "token_net_balances",
    (TOKEN, ANN, 505, 305, 200, 4),
    (TOKEN, BOB, 200, 0, 200, 1),
    (TOKEN, ZERO_ADDRESS, 100, 500, -400, 2),
    staged_logs=LEDGER_LOGS,
)
example(
    "daily_balance_history",
    (TOKEN, ANN, FIRST, 300, 300, THIRD),
    (TOKEN, ANN, THIRD, -100, 200, None),
    (TOKEN, BOB, FIRST, 200, 200, None),
    (TOKEN, ZERO_ADDRESS, FIRST, -500, -500, THIRD),
    (TOKEN, ZERO_ADDRESS, THIRD, 100, -400, None),
    staged_logs=LEDGER_LOGS,
)
example("holder_concentration", (TOKEN, 2, 400, ANN, 1.0, 0.5), staged_logs=LEDGER_LOGS)
example(
    "mint_burn_supply",
    (TOKEN, FIRST, 1, 0, 500, 0, 500),
    (TOKEN, THIRD, 0, 1, 0, 100, 400),
    staged_logs=LEDGER_LOGS,
)
example(
    "portfolio_value",
    (ANN, 1, 1, 6.0),
    (BOB, 2, 1, 6.0),
    staged_logs=[*LEDGER_LOGS, log("unlisted", "01 10:00", CY, BOB, 1, address=OTHER)],
    prices=[*QUOTES, make_price("09 00:00", None)],
)
example(
    "staged_file_inventory",
    ("one", 3, 2, 7, 7, 2, 2, False),
    ("two", 4, 4, None, None, 4, 3, True),
    staged_logs=LEDGER_LOGS,
)
example(
    "feed_archive_reconciliation",
    ("gift", 0, "amount_differs", 201.0, 200.0),
    ("burn", 0, "missing_in_feed", None, 100.0),
    ("extra", 0, "missing_in_archive", 1.0, None),
    transfers=[
        make_transfer(tx_hash, "01 10:00", raw_amount=amount)
        for tx_hash, amount in [("mint", 500.0000001), ("gift", 201.0), ("extra", 1.0)]
    ],
    staged_logs=LEDGER_LOGS[:4],
)

# Ann swaps one $3 token twice, receiving one and then two of another token. Mints are not swaps.
SWAPS = [
    leg
    for tx_hash, trader, amount in [
        ("a", ANN, 10.0),
        ("b", ANN, 20.0),
        ("c", ZERO_ADDRESS, 5.0),
    ]
    for leg in (
        make_payment(tx_hash, "01 12:59", trader, BOB),
        make_payment(
            tx_hash,
            "01 13:00",
            BOB,
            trader,
            event_index=1,
            token_address=OTHER,
            raw_amount=amount,
        ),
        make_payment(tx_hash, None, BOB, trader, event_index=2, raw_amount=0.0),
    )
]
example(
    "swap_detection",
    (ETH, "a", ANN, TOKEN, 100.0, OTHER, 10.0, 2),
    (ETH, "b", ANN, TOKEN, 100.0, OTHER, 20.0, 2),
    transfers=SWAPS,
)
example(
    "swap_implied_prices",
    (ETH, OTHER, at("01 12:00"), 2, 6.0, 2.25, None),
    transfers=SWAPS,
    prices=QUOTES,
    asset_metadata=[make_asset(), make_asset(token_address=OTHER, decimals=1)],
)
example(
    "round_trip_transfers",
    (ETH, "out", 0, at("01 10:00"), "back", 0, at("01 11:00")),
    transfers=[
        make_payment("out", "01 10:00", ANN, BOB),
        make_payment("out", "01 10:10", BOB, ANN, event_index=1),
        make_payment("at once", "01 10:00", BOB, ANN),
        *(
            make_payment(tx_hash, "01 11:00", BOB, ANN)
            for tx_hash in ("back", "back too")
        ),
        make_payment("too late", "01 12:00:01", ANN, BOB),
    ],
)
example(
    "unusual_transfer_amounts",
    (ETH, "19", 0, TOKEN, 101.0, 1.0, 101.0),
    transfers=[
        make_transfer(str(index), None, raw_amount=amount)
        for index, amount in enumerate(
            [1.0] * 10 + [2.0] * 8 + [100.0, 101.0, 0.0, None]
        )
    ],
)

# Ann buys 2e30 units for $2,000 and sells a quarter for $1,000.
example(
    "realized_gains_fifo",
    (ETH, TOKEN, ANN, 1, 0, 5e29, 5e29, 0.0, 0.0, 1000.0, 500.0, 500.0),
    transfers=[
        make_payment("buy", "01 10:00", None, ANN, raw_amount=2e30),
        make_payment("sell", "01 11:00", ANN, None, raw_amount=5e29),
    ],
    prices=[make_price("01 10:00", 1000.0), make_price("01 11:00", 2000.0)],
    asset_metadata=[make_asset(decimals=30)],
)

# Ann's opening balance is one token bought at $1. She buys another at $2 and sells three at $3.
example(
    "gains_from_opening_balances",
    (ETH, TOKEN, ANN, 1, 0, 300.0, 200.0, 0.0, 100.0, 6.0, 3.0, 3.0),
    transfers=[
        make_payment("buy", "01 10:00", None, ANN),
        make_payment("sell", "01 12:00", ANN, None, raw_amount=300.0),
    ],
    prices=[make_price("01 10:00", 2.0), make_price("01 12:00", 3.0)],
    opening_balances=[
        dict(
            blockchain=ETH,
            token_address=TOKEN.upper(),
            holder=ANN,
            raw_amount=x,
            usd_price=usd,
        )
        for x, usd in [(100.0, 1.0), (50.0, 7.0), (None, 7.0)]
    ],
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, run_ahead):
    input_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_report(name: str) -> list:
        data_dir = write_tables(input_dirs[name], EXAMPLES[name][0])
        return get_all_queries()[name](spark.newSession(), data_dir).collect()

    return run_ahead(run_report)


@pytest.mark.parametrize("case", [(name,) for name in EXAMPLES], ids="".join)
def test_report_matches_expected_rows(case, results):
    assert_same_rows(results[case].result(), EXAMPLES[case[0]][1])


def test_every_report_with_sql_spec_has_a_hand_calculated_example():
    reports = {
        name
        for name, query in get_all_queries().items()
        if ".analytics." in query.__module__
    }
    assert reports & set(list_sql_specs()) <= set(EXAMPLES)
