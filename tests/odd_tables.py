"""Generate small source tables with frequent nulls, duplicates, ties and boundary timestamps.

All data is synthetic, including the malformed messages and CSV lines. Values are sampled from
low-cardinality sets so that every kind of collision occurs many times.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from transfermart.functions.logs import TRANSFER_SIGNATURE, ZERO_ADDRESS
from transfermart.schemas import SOURCE_SCHEMAS

TICK = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)

CHAINS = ["ethereum", "ethereum", "lumvara"]
TOKENS = ["0x" + digit * 40 for digit in "aaabbcd"] + ["0x" + "A" * 40]
ADDRESSES = ["0x" + "e" * 39 + digit for digit in "0011123456789"] + [
    "0x" + "E" * 39 + "1"
]
ADDRESSES += ["", ZERO_ADDRESS, None]

# Times near midnight run or date-range boundaries, and in New York's daylight saving time gap.
BASE_TIMES = [
    datetime(2025, 3, day, hour) for day, hour in [(1, 23), (4, 0), (5, 23), (9, 2)]
]
BASE_TIMES += [datetime(2025, 3, 10, 23), datetime(2025, 3, 13, 23)]
OFFSETS = [timedelta(0), TICK, SECOND, 15 * MINUTE, 15 * MINUTE + TICK, 30 * MINUTE]
OFFSETS += [
    30 * MINUTE + SECOND,
    HOUR - TICK,
    HOUR,
    HOUR + TICK,
    2 * HOUR,
    3 * HOUR,
    DAY,
]
DELAYS = [
    timedelta(0),
    SECOND,
    MINUTE,
    2 * HOUR,
    2 * HOUR + TICK,
    DAY,
    DAY + TICK,
    4 * DAY,
]

AMOUNTS = [
    0,
    1,
    255,
    2**53 + 1,
    2**64,
    10**28 - 1,
    10**28,
    10**38 - 1,
    10**38,
    2**256 - 1,
]
HEX_AMOUNTS = [f"0x{amount:064x}" for amount in AMOUNTS + [5, 70, 900] * 6]
HEX_AMOUNTS += [
    "0xFf",
    "0x" + "0" * 70 + "7",
    "0x" + "1" * 65,
    "0x",
    "0X1",
    "0x-1",
    "0x1g",
]
HEX_AMOUNTS += ["0x1\n", " 0x1", "", None]

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, ddl in SOURCE_SCHEMAS.items():
        fields = [column.split()[:2] for column in ddl.split(",")]
        schema = pa.schema(
            [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = Random(seed)
    return {
        "token_transfers": _add_duplicates(rng, _random_transfers(rng)),
        "token_prices": _add_duplicates(rng, [_random_price(rng) for _ in range(220)]),
        "asset_metadata": _add_duplicates(rng, [_random_asset(rng) for _ in range(9)]),
        "block_headers": _add_duplicates(rng, _random_block_headers(rng)),
        "log_messages": [
            _random_message(rng, row_id) for row_id in rng.sample(range(999), 400)
        ],
        "price_responses": [
            _random_response(rng, row_id) for row_id in rng.sample(range(999), 300)
        ],
        "staged_logs": _add_duplicates(rng, _random_staged_logs(rng)),
        "asset_csv_lines": [
            _random_asset_line(rng, row_id) for row_id in rng.sample(range(999), 80)
        ],
        "price_csv_lines": [
            _random_price_line(rng, row_id) for row_id in rng.sample(range(999), 300)
        ],
        "address_labels": _random_labels(rng),
        "opening_balances": _add_duplicates(
            rng, [_random_opening_balance(rng) for _ in range(40)]
        ),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _maybe_edge_case(rng: Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_time(rng: Random) -> datetime:
    return rng.choice(BASE_TIMES) + rng.choice(OFFSETS)


def _random_transaction_hash(rng: Random) -> str:
    return f"0xt{rng.randrange(200):03d}"


def _random_transfers(rng: Random) -> list[dict]:
    rows_by_key = {}
    for _ in range(1500):
        event_time = _random_time(rng)
        row = {
            "blockchain": rng.choice(CHAINS),
            "from_address": rng.choice(ADDRESSES),
            "to_address": rng.choice(ADDRESSES),
            "token_address": rng.choice(TOKENS),
            "raw_amount": _maybe_edge_case(
                rng, rng.choice([5.0, 5.0, 70.0]), None, 0.0, -3.5, 1e6, 1e77
            ),
            "transaction_hash": _random_transaction_hash(rng),
            "event_index": rng.randrange(4),
            "block_timestamp": _maybe_edge_case(rng, event_time, None),
            "block_number": _maybe_edge_case(
                rng, float(2**31 + rng.randrange(12)), None, 2**31 + 0.5, 1e30
            ),
            "block_hash": _maybe_edge_case(rng, "0xfinal", None, "0xdead", "0xdead"),
            "inserted_at": event_time + rng.choice(DELAYS),
        }
        # Rows with the same transfer key and inserted_at are always exact duplicates.
        dedup_columns = ("blockchain", "transaction_hash", "event_index", "inserted_at")
        rows_by_key[tuple(row[name] for name in dedup_columns)] = row
    return list(rows_by_key.values())


def _random_price(rng: Random) -> dict:
    quote_time = _random_time(rng)
    return {
        "blockchain": rng.choice(CHAINS),
        "token_address": rng.choice(TOKENS[:-2] + TOKENS[-1:]),
        "timestamp": quote_time,
        "usd_price": _maybe_edge_case(
            rng, rng.choice([1.0, 2.0, 2.5, 9.0]), None, 0.0, -1.0
        ),
        "inserted_at": _maybe_edge_case(rng, quote_time + rng.choice(DELAYS), None),
    }


def _random_asset(rng: Random) -> dict:
    return {
        "id": rng.choice(["gold", "gold", "dollar"]),
        "symbol": rng.choice(["gld", " gld "]),
        "name": rng.choice(["Gold", "Ünit 通証", ""]),
        "blockchain": rng.choice(CHAINS[1:]),
        "token_address": rng.choice(TOKENS),
        "decimals": rng.choice([0, 2, 2, 40]),
        "provider": rng.choice(["north", "south"]),
    }


def _random_block_headers(rng: Random) -> list[dict]:
    return [
        {
            "blockchain": chain,
            "block_number": 2**31 + height,
            "block_hash": "0xfinal",
            "block_timestamp": _random_time(rng),
        }
        for chain in CHAINS[1:]
        for height in range(10)
    ]


def _random_topics(rng: Random) -> list[str | None] | None:
    sender, receiver = (
        "0x" + address[2:].rjust(64, "0")
        for address in rng.choices(ADDRESSES[:-1], k=2)
    )
    topics = [TRANSFER_SIGNATURE, sender, receiver]
    malformed = [None, [], topics[:2], [*topics, sender], [topics[0], None, receiver]]
    return _maybe_edge_case(
        rng, topics, *malformed, [topics[0], "0x1", receiver], ["0xother", *topics[1:]]
    )


def _random_message(rng: Random, message_id: int) -> dict:
    log = {
        "address": _maybe_edge_case(rng, rng.choice(TOKENS), None),
        "topics": _maybe_edge_case(
            rng, _random_topics(rng), _random_topics(rng), "none", {}
        ),
        "data": rng.choice(HEX_AMOUNTS),
        "blockNumber": _maybe_edge_case(
            rng, "0x1A", None, 26, "0x" + "f" * 15, "0x" + "f" * 16
        ),
        "transactionHash": _maybe_edge_case(rng, f"0xt{rng.randrange(30):03d}", None),
        "blockHash": rng.choice(["0xfinal", "0xfinal", "0xdead", None]),
        "logIndex": _maybe_edge_case(
            rng, rng.choice(["0x1", "0x01", "0x2"]), "0xzz", None
        ),
        "removed": _maybe_edge_case(rng, False, True, True, "true", None),
    }
    payload = json.dumps(
        {"params": {"result": log}, "extra": [1]}, indent=rng.choice([None, 1])
    )
    malformed = [
        None,
        "",
        payload[:-3],
        f"{payload} x",
        f"[{payload}]",
        payload.replace('"', "'"),
        "null",
        "7",
    ]
    missing_event = ["{}", '{"params": 1}', '{"params": {"result": "0x1"}}']
    missing_event += ['{"params": {"result": []}}']
    return {
        "message_id": message_id,
        "received_at": datetime(2025, 3, 14, 22) + rng.choice(OFFSETS),
        "message": (
            rng.choice([*malformed, *missing_event]) if rng.random() < 0.15 else payload
        ),
    }


def _random_response(rng: Random, response_id: int) -> dict:
    token = rng.choice(TOKENS)
    quoted_at = 1_741_989_600 + rng.choice([0, 1, 3600, 7200])

    def make_quote():
        usd = _maybe_edge_case(
            rng, rng.choice([0, 2, 1.5, 2.5e-9]), None, "1.5", True, [1]
        )
        epoch_seconds = _maybe_edge_case(
            rng, quoted_at, None, -1, 1.5, str(quoted_at), 253402300799, 253402300800
        )
        return _maybe_edge_case(
            rng, {"usd": usd, "last_updated_at": epoch_seconds}, None, {}, 3, "n/a", []
        )

    keys = rng.choice(
        [[token.lower()], ["0xz", token.lower()], ["0xz", "0x0"], [token.upper()]]
    )
    body = json.dumps({key: make_quote() for key in keys})
    return {
        "response_id": response_id,
        "requested_at": datetime(2025, 3, 17, 23) + rng.choice(OFFSETS),
        "blockchain": rng.choice(CHAINS),
        "token_address": token,
        "http_status": _maybe_edge_case(rng, 200, None, 399, 400, 503),
        "body": _maybe_edge_case(
            rng, body, None, "", "{}", "[]", "<html>", body[:-1], f"{body}}}"
        ),
    }


def _random_staged_logs(rng: Random) -> list[dict]:
    files = [
        "logs/date=2025-03-01/logs.parquet",
        "logs/date=2025-03-02/a b+c%20.parquet",
    ]
    files += [
        "logs/date=2025-03-02/logs.parquet",
        "logs/date=2025-03-02_late/Ü.parquet",
        "",
    ]
    rows = [
        {
            "file_name": rng.choice(files),
            "address": _maybe_edge_case(rng, rng.choice(TOKENS), None),
            "block_number": _maybe_edge_case(rng, 2**31 + rng.randrange(12), None),
            "block_timestamp": _maybe_edge_case(rng, _random_time(rng), None),
            "log_index": _maybe_edge_case(rng, rng.randrange(5), None),
            "transaction_hash": _maybe_edge_case(
                rng, f"0xt{rng.randrange(60):03d}", None
            ),
            "data": rng.choice(HEX_AMOUNTS),
            "topics": _random_topics(rng),
        }
        for _ in range(700)
    ]
    return rows + [{**row, "file_name": rng.choice(files)} for row in rows[:60]]


def _random_csv_line(rng: Random, fields: list[str], header: str) -> str | None:
    line = ",".join(fields)
    quoted_line = ",".join(field if '"' in field else f'"{field}"' for field in fields)
    malformed = [
        None,
        "",
        header,
        f"{line},",
        f"{line},x",
        ",".join(fields[1:]),
        f'"{line}',
    ]
    malformed += [",".join([empty, *fields[1:]]) for empty in ("", '""')]
    return (
        rng.choice(malformed)
        if rng.random() < 0.2
        else rng.choice([line, line, quoted_line])
    )


def _random_asset_line(rng: Random, line_id: int) -> dict:
    name = _maybe_edge_case(
        rng, "Gold", '"Gold, Wrapped"', '"The ""Gold"""', " Gold ", "#\\N", "通証"
    )
    decimals = _maybe_edge_case(
        rng, rng.choice(["6", "06", "18"]), "100", "-1", "6.0", " 6"
    )
    fields = [
        "gold",
        "gld",
        name,
        rng.choice(CHAINS),
        rng.choice(TOKENS[3:]),
        decimals,
        "north",
    ]
    return {
        "line_id": line_id,
        "delivered_on": date(2025, 3, rng.randrange(1, 7)),
        "line": _random_csv_line(
            rng, fields, "id,symbol,name,blockchain,token_address,decimals,provider"
        ),
    }


def _random_price_line(rng: Random, line_id: int) -> dict:
    invalid_times = [
        "2025-02-30 00:00:00",
        "2025-3-1 00:00:00",
        "2025-03-01T00:00:00",
        "2025-03-01",
    ]
    quote_time = _maybe_edge_case(
        rng,
        f"{_random_time(rng):%Y-%m-%d %H:%M:%S}",
        *invalid_times,
        "2025-03-01 24:00:00",
    )
    invalid_prices = ["-1", "+1", "1e999", "NaN", "1d", " 1", "0x1"]
    price = _maybe_edge_case(
        rng, rng.choice(["0", "1", "1.04", "1.05", "15E-1", ".5"]), *invalid_prices
    )
    fields = [rng.choice(CHAINS), rng.choice(TOKENS[:4]), quote_time, price]
    return {
        "line_id": line_id,
        "provider": rng.choice(["north", "south", "east", "west"]),
        "line": _random_csv_line(
            rng, fields, "blockchain,token_address,timestamp,usd_price"
        ),
    }


def _random_labels(rng: Random) -> list[dict]:
    labels = [
        {
            "address": address,
            "kind": rng.choice(["eoa", "dapp", None]),
            "watched": watched,
        }
        for address in [*ADDRESSES[:-1], "0xunseen"]
        for watched in rng.choice([[False], [None], [False, None]])
    ]
    return [*labels, {"address": "0x" + "E" * 39 + "9", "kind": None, "watched": True}]


def _random_opening_balance(rng: Random) -> dict:
    return {
        "blockchain": rng.choice(CHAINS),
        "token_address": rng.choice(TOKENS),
        "holder": rng.choice(ADDRESSES[:-1]),
        "raw_amount": rng.choice([70.0, 500.0, 1e77, 0.0, None]),
        "usd_price": rng.choice([0.0, 1.5, 4.0, None]),
    }
