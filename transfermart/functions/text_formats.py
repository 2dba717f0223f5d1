"""Strict JSON and CSV parsing.

Spark's parsers are permissive: they accept single quotes, trailing text and missing or extra
fields. Truncated or malformed input must be rejected instead, so these functions return null for it.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_csv,
    from_json,
    get,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    when,
)

from transfermart.functions import as_column, evaluate_once

# Last key of the JSON object that wraps the input. It is random so that no input can spoof it.
_SENTINEL = secrets.token_hex(16)

_CORRUPT_RECORD_COLUMN = "misfit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_NON_EMPTY_CSV_FIELD = r'(?:"(?:[^"]++|"")++"|[^",]++)'


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse `text` as exactly one JSON value that fully matches `schema`, or return null."""
    # The parser stops after the first value, so wrap the text as the first entry of a two-entry
    # map. Any trailing content then adds an entry or closes the map before the sentinel key.
    prefix = lit(f'{{"{_SENTINEL}":{{"":')
    suffix = lit(f',"{_SENTINEL}":null}}}}')
    fields = f"`{_SENTINEL}` map<string, {schema}>, {_CORRUPT_RECORD_COLUMN} string"
    parsed = from_json(
        concat(prefix, as_column(text), suffix), fields, _STRICT_JSON_OPTIONS
    )

    def unwrap_value(wrapper: Column) -> Column:
        is_valid = wrapper[_CORRUPT_RECORD_COLUMN].isNull() & (
            map_keys(wrapper[_SENTINEL]) == lit(["", _SENTINEL])
        )
        return when(is_valid, get(map_values(wrapper[_SENTINEL]), 0))

    return evaluate_once(parsed, unwrap_value)


def parse_json_object(text: Column | str) -> Column:
    """Parse any JSON object as ``map<string,variant>``, preserving key order, or return null.

    This is several times slower than `parse_strict_json` with a typed schema, so use it as a
    fallback for input that the typed parse rejects.
    """
    return parse_strict_json(text, "map<string,variant>")


def json_number(value: Column) -> Column:
    """Cast a variant to ``double`` if it is a finite JSON number; numeric strings yield null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return finite_or_null(when(is_number, value.try_cast("double")))


def json_integer(value: Column) -> Column:
    """Cast a variant to ``bigint`` if it is a JSON integer literal, or return null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_csv_fields(line: Column | str, field_names: tuple[str, ...]) -> Column:
    """Parse a CSV line into a struct of strings; null on missing, extra or empty fields."""
    line = as_column(line)
    pattern = rf"\A{_NON_EMPTY_CSV_FIELD}(?:,{_NON_EMPTY_CSV_FIELD}){{{len(field_names) - 1}}}\z"
    schema = ", ".join(f"`{name}` string" for name in field_names)
    return when(line.rlike(pattern), from_csv(line, schema, {"escape": '"'}))


def parse_unsigned_decimal(text: Column) -> Column:
    """Parse a finite, unsigned decimal with an optional exponent as ``double``; null if invalid."""
    well_formed = text.rlike(
        r"\A(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
    )
    return finite_or_null(when(well_formed, text.try_cast("double")))


def parse_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` string as ``timestamp_ntz``; null if invalid."""
    well_formed = text.rlike(
        r"\A(?!0000)[0-9]{4}(?:-[0-9]{2}){2} [0-9]{2}(?::[0-9]{2}){2}\z"
    )
    return when(well_formed, text.try_cast("timestamp_ntz"))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < float("inf"), number)
