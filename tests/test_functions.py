"""Tests for column functions, using Python's arithmetic and parsers as the reference."""

from datetime import datetime, timedelta
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col, map_keys

from tests.rows import make_df
from transfermart.functions import clock, hexadecimal, text_formats, wide

_RNG = Random(3)
UINT256_VALUES = [
    0,
    1,
    2**53 + 1,
    2**64 - 1,
    2**64,
    10**38 - 1,
    10**38,
    10**72,
    2**256 - 1,
]
UINT256_VALUES += [_RNG.getrandbits(bits) for bits in range(1, 257)]

# Synthetic examples of malformed hex strings.
INVALID_HEX = [None, "", "0x", "1", "0X1", "0x-1", "0x1g", "0x 1", "0x1\n", "0x١"]


def evaluate(spark, data_type, values, column_fn):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize("spelling", ["0x{:x}", "0x{:064X}"])
def test_uint256_hex_decodes_exactly(spark, spelling):
    hex_strings = [spelling.format(value) for value in UINT256_VALUES]
    decoders = (
        hexadecimal.hex_to_text,
        hexadecimal.hex_to_double,
        hexadecimal.hex_to_decimal,
    )
    decoded = [evaluate(spark, "string", hex_strings, decode) for decode in decoders]
    assert decoded[0] == [str(value) for value in UINT256_VALUES]
    assert decoded[1] == [float(value) for value in UINT256_VALUES]
    assert decoded[2] == [value if value < 10**38 else None for value in UINT256_VALUES]


@pytest.mark.parametrize("kind", ["long", "double", "decimal", "text"])
def test_invalid_hex_decodes_to_null(spark, kind):
    decoded = evaluate(
        spark, "string", INVALID_HEX, getattr(hexadecimal, f"hex_to_{kind}")
    )
    assert decoded == [None] * len(INVALID_HEX)


def test_long_and_double_limit_digit_count_but_decimal_limits_value(spark):
    padded = "0x" + "0" * 5000 + "f"
    assert evaluate(spark, "string", [padded], hexadecimal.hex_to_decimal) == [15]
    assert evaluate(spark, "string", [padded], hexadecimal.hex_to_double) == [None]
    longs = evaluate(
        spark, "string", ["0x" + "f" * 15, "0x" + "f" * 16], hexadecimal.hex_to_long
    )
    assert longs == [16**15 - 1, None]


def as_integer(limbs) -> int:
    return sum(int(limb) << 86 * index for index, limb in enumerate(reversed(limbs)))


def test_double_to_wide_integer_preserves_all_integer_digits(spark):
    amounts = [0.9, 2.0**62, 2.0**86, *map(float, UINT256_VALUES)]
    wide_integers = evaluate(spark, "double", amounts, wide.of)
    assert list(map(as_integer, wide_integers)) == list(map(int, amounts))
    with pytest.raises(Exception, match="no amount of base units"):
        evaluate(spark, "double", [1e99], wide.of)


def test_wide_integers_add_and_subtract_exactly(spark):
    pairs = [
        (float(_RNG.choice(UINT256_VALUES)), float(value)) for value in UINT256_VALUES
    ] + [(2.0**85, 2.0**85)]
    df = make_df(spark, "a double, b double", pairs).select(
        *(wide.of(x).alias(x) for x in "ab")
    )
    results = df.select(
        wide.add("a", "b"), wide.saturating_subtract("a", "b")
    ).collect()
    expected = [(int(a) + int(b), max(int(a) - int(b), 0)) for a, b in pairs]
    assert [tuple(map(as_integer, row)) for row in results] == expected
    assert all(
        0 <= limb < 2**86 for row in results for number in row for limb in number[1:]
    )


def test_parse_json_object_rejects_delimiter_injection(spark):
    # Synthetic suffixes that try to close any wrapper the parser adds around the input.
    fragments = ["", "]", "}", ",null", ',"":{}', ',"x":{"y":1', ',"x":[1', " junk"]
    texts = sorted(
        {'{"a": 1}' + "".join(suffix) for suffix in product(fragments, repeat=4)}
    )
    accepted = evaluate(
        spark, "string", texts, lambda x: text_formats.parse_json_object(x).isNotNull()
    )
    assert [text for text, is_valid in zip(texts, accepted) if is_valid] == ['{"a": 1}']


def test_timestamp_truncation_is_consistent_across_time_zones_and_centuries(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 44, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    timestamps += [datetime(2025, 11, 2, 1, 30), datetime(9999, 12, 31, 23, 59, 59, 1)]

    def truncate(column_fn):
        return evaluate(spark, "timestamp_ntz", timestamps, column_fn)

    assert truncate(clock.whole_second) == [
        ts.replace(microsecond=0) for ts in timestamps
    ]
    assert truncate(clock.clock_hour) == [
        datetime(*ts.timetuple()[:4]) for ts in timestamps
    ]
    assert truncate(clock.hour_number) == [
        (ts - clock.EPOCH) // timedelta(hours=1) for ts in timestamps
    ]
    assert truncate(lambda ts: clock.floor_to_minutes(ts, 15)) == [
        datetime(*ts.timetuple()[:4], ts.minute // 15 * 15) for ts in timestamps
    ]


def test_floor_to_minutes_requires_divisor_of_60(spark):
    with pytest.raises(ValueError):
        clock.floor_to_minutes("value", 7)


def test_parse_json_object_requires_single_well_formed_object(spark):
    # Synthetic examples of malformed or non-object JSON.
    invalid = [
        None,
        "",
        "[]",
        "null",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
    ]
    invalid += ['{"a":1},{"b":2}', '[{"a":1}]']
    texts = [' {"b": 1, "a": null} ', "{}", *invalid]
    keys = evaluate(
        spark, "string", texts, lambda t: map_keys(text_formats.parse_json_object(t))
    )
    assert keys == [["b", "a"], [], *[None] * len(invalid)]


def test_parse_strict_json_returns_null_on_any_type_mismatch(spark):
    texts = [
        '{"a": [1], "extra": 2}',
        '{"a": [1, "x"]}',
        '{"a": 1}',
        '{"a": [1.5]}',
        "[]",
    ]
    schema = "struct<a: array<int>>"
    parsed = evaluate(
        spark,
        "string",
        texts,
        lambda text: text_formats.parse_strict_json(text, schema),
    )
    assert parsed == [([1],), *[None] * 4]


def test_parse_csv_fields_is_strict_and_handles_long_values(spark):
    long_field = 'x""' * 50_000
    lines = [
        'a,"b, ""c"""',
        " a , b ",
        f'a,"{long_field}"',
        "a",
        "a,b,c",
        "a,",
        'a,""',
        'a,"b',
        None,
    ]
    fields = evaluate(
        spark, "string", lines, lambda t: text_formats.parse_csv_fields(t, ("p", "q"))
    )
    assert fields == [
        ("a", 'b, "c"'),
        (" a ", " b "),
        ("a", 'x"' * 50_000),
        *[None] * 6,
    ]
