"""Exact arithmetic on amounts of base units, which have 256 bits where a decimal holds 126.

A wide integer is a struct of three decimal limbs, most significant first. The lower two lie between
0 and the base, so wide integers compare and sort like the numbers they stand for. The limbs leave
room to add up a million million of the largest amounts before carrying.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    format_string,
    lit,
    pmod,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from transfermart.functions import as_column, evaluate_once

LIMBS = ("high", "middle", "low")

_BASE = 2**86
_LIMB_TYPE = "decimal(38,0)"

# What the highest limb can still hold: a million million times the greatest 256-bit word.
_CAPACITY = 2.0**296


def of(amount: Column | str) -> Column:
    """The whole part of a non-negative ``double``. One far beyond 256 bits fails the job."""
    amount, base = as_column(amount), float(_BASE)
    parts = amount / base**2, amount / base % base, amount % base
    refusal = raise_error(format_string("%s is no amount of base units", amount))
    return when(amount < _CAPACITY, _pack_limbs(map(_to_exact_decimal, parts))).when(
        amount.isNotNull(), refusal
    )


def zero() -> Column:
    """The number 0."""
    return _pack_limbs(lit(0) for _ in LIMBS)


def from_limbs(limbs: Iterable[Column]) -> Column:
    """The number whose limbs, before carrying, are these sums or differences. Null counts as 0."""

    def carried(raw: Column) -> Column:
        high = raw["high"]
        middle = raw["middle"] + _quotient(raw["low"])
        low = _remainder(raw["low"])
        return evaluate_once(
            middle, lambda x: _pack_limbs([high + _quotient(x), _remainder(x), low])
        )

    return evaluate_once(_pack_limbs(map(zeroifnull, limbs)), carried)


def add(left: Column | str, right: Column | str) -> Column:
    """The sum. Operands are evaluated once per limb, so they should be plain columns."""
    return from_limbs(as_column(left)[limb] + as_column(right)[limb] for limb in LIMBS)


def saturating_subtract(left: Column | str, right: Column | str) -> Column:
    """By how much `left` exceeds `right`; 0 if it does not, or if either is null. See `plus`."""
    left, right = as_column(left), as_column(right)
    difference = from_limbs(left[limb] - right[limb] for limb in LIMBS)
    return when(left > right, difference).otherwise(zero())


def to_double(number: Column | str) -> Column:
    """The number, rounded to a ``double``."""
    high, middle, low = (as_column(number)[limb].cast("double") for limb in LIMBS)
    return (high * float(_BASE) + middle) * float(_BASE) + low


def _pack_limbs(limbs: Iterable[Column]) -> Column:
    return struct(
        *(limb.cast(_LIMB_TYPE).alias(name) for limb, name in zip(limbs, LIMBS))
    )


def _to_exact_decimal(part: Column) -> Column:
    """A plain cast to decimal goes through the printed form, which lacks the last digits."""
    high = (part / 2**62).cast("bigint")
    low = (part % 2**62).cast("bigint")
    return high.cast("decimal(19,0)") * 2**62 + low


def _remainder(limb: Column) -> Column:
    base = lit(Decimal(_BASE))
    return when((limb >= 0) & (limb < base), limb).otherwise(pmod(limb, base))


def _quotient(limb: Column) -> Column:
    whole = limb - _remainder(limb)
    return when(whole == 0, 0).otherwise(
        call_function("div", whole, lit(Decimal(_BASE)))
    )
