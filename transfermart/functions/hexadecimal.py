"""Numeric conversions for ``0x``-prefixed hex strings, up to a 256-bit EVM word.

Spark's ``conv`` is limited to 64 bits and treats invalid digits as zero, so each conversion
validates its input first and returns null for values it cannot represent.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    conv,
    expr,
    lit,
    lpad,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    struct,
    substr,
    substring,
    transform,
    try_add,
    try_multiply,
    when,
    zip_with,
)

from transfermart.functions import as_column

WORD_DIGITS = 64

# Fifteen hex digits always fit in a signed 64-bit integer.
LONG_DIGITS = 15

# Validates the string and strips leading zeros in one pass.
_UINT128_HEX_PATTERN = r"\A0x0*([1-9a-fA-F][0-9a-fA-F]{0,31}+|0)\z"

# Long multiplication for `hex_to_text`: the products of eight 32-bit limbs and eight-digit decimal
# groups sum to less than 2^63, and ten groups cover the 78 decimal digits of a uint256.
_LIMB_DIGITS = 8
_GROUP_DIGITS = 8
_GROUP_COUNT = 10


def is_hex(text: Column | str, max_digits: int | None = None) -> Column:
    """Check whether `text` is ``0x`` followed by 1 to `max_digits` hex digits; false for null."""
    pattern = rf"\A0x[0-9a-fA-F]{{1,{max_digits or ''}}}\z"
    return coalesce(as_column(text).rlike(pattern), lit(False))


def hex_to_long(text: Column | str) -> Column:
    """Convert a hex string of up to 15 digits to ``bigint``."""
    return when(
        is_hex(text, LONG_DIGITS),
        _hex_to_base_ten(_strip_hex_prefix(text)).cast("bigint"),
    )


def hex_to_double(text: Column | str) -> Column:
    """Convert a hex string of up to 64 digits to the nearest ``double``."""
    # Appending a binary exponent makes a hex floating-point literal, which is rounded only once.
    literal = concat(as_column(text), lit("p0"))
    return when(is_hex(text, WORD_DIGITS), literal.cast("double"))


def hex_to_decimal(text: Column | str) -> Column:
    """Convert a hex string of any length to an exact ``decimal(38,0)``; null if >= 10^38."""
    significant = nullif(
        regexp_extract(as_column(text), _UINT128_HEX_PATTERN, 1), lit("")
    )
    digits = lpad(significant, 32, "0")
    high, low = (
        _hex_to_base_ten(substring(digits, pos, 16)).cast("decimal(20,0)")
        for pos in (1, 17)
    )
    value = try_add(try_multiply(high, lit(Decimal(2**64))), low)
    return value.cast("decimal(38,0)")


def hex_to_text(text: Column | str) -> Column:
    """Convert a hex string of up to 64 digits to an exact decimal string without leading zeros."""
    decimal_str = coalesce(
        hex_to_decimal(text).cast("string"), _uint256_to_decimal_string(text)
    )
    return when(is_hex(text, WORD_DIGITS), decimal_str)


def _uint256_to_decimal_string(text: Column | str) -> Column:
    """Convert a non-zero hex uint256 to a decimal string by summing limbs times place values."""
    base = 10**_GROUP_DIGITS
    limb_count = WORD_DIGITS // _LIMB_DIGITS
    place_values = [
        16 ** (_LIMB_DIGITS * power) for power in reversed(range(limb_count))
    ]
    weights_sql = ", ".join(
        f"array({', '.join(f'{place // base**group % base}L' for place in place_values)})"
        for group in range(_GROUP_COUNT)
    )
    limbs = transform(
        regexp_extract_all(
            lpad(_strip_hex_prefix(text), WORD_DIGITS, "0"), lit("." * _LIMB_DIGITS), 0
        ),
        lambda limb: _hex_to_base_ten(limb).cast("bigint"),
    )

    def prepend_digit_group(acc: Column, group_weights: Column) -> Column:
        products = zip_with(limbs, group_weights, lambda limb, weight: limb * weight)
        total = aggregate(
            products, acc["carry"], lambda subtotal, product: subtotal + product
        )
        group = lpad((total % base).cast("string"), _GROUP_DIGITS, "0")
        return struct(
            call_function("div", total, lit(base)).alias("carry"),
            concat(group, acc["digits"]).alias("digits"),
        )

    initial = struct(lit(0).cast("bigint").alias("carry"), lit("").alias("digits"))
    result = aggregate(expr(f"array({weights_sql})"), initial, prepend_digit_group)
    return ltrim(result["digits"], lit("0"))


def _strip_hex_prefix(text: Column | str) -> Column:
    return substr(as_column(text), lit(3))


def _hex_to_base_ten(digits: Column) -> Column:
    return conv(digits, 16, 10)
