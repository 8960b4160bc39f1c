"""Strict JSON parsing that distinguishes invalid values from missing ones.

Spark's parser is permissive: it returns partial results for malformed records, ignores text after the first
value and coerces numbers to strings. An ingest that accepts or rejects each run atomically must detect these
cases without raising an error that would fail the other runs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

_SENTINEL_KEY = f"seal_{secrets.token_hex(16)}"

_INTEGER_PATTERN = r"[+-]?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)"
)


def parse_object(text: Column | str, fields: str) -> Column:
    """Parse the text into a struct of ``fields``, or return null unless it is exactly one matching JSON object.

    The text is wrapped in an array and followed by a sentinel with a random key that the input cannot forge. Trailing
    content or an early closing bracket is detected because the sentinel is no longer the second and last element.
    """
    envelope = F.from_json(
        F.concat(F.lit('{"content":['), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}')),
        f"content array<struct<{fields}, {_SENTINEL_KEY} boolean>>, corrupt string",
        _JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        content = parsed["content"]
        is_valid = (
            parsed["corrupt"].isNull()
            & (F.size(content) == 2)
            & F.get(content, 1)[_SENTINEL_KEY]
        )
        return F.when(is_valid, F.get(content, 0).dropFields(_SENTINEL_KEY))

    # Bind the envelope to a lambda variable so it is parsed once rather than on every reference.
    return F.get(F.transform(F.array(envelope), unwrap), 0)


def integer_or_null(text: Column) -> Column:
    """Parse the entire string as a 64-bit integer, or return null if it is invalid."""
    return _cast_if_matching(text, _INTEGER_PATTERN, "bigint")


def date_or_null(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, or return null if it is invalid. Year 0000 is invalid."""
    return _cast_if_matching(text, _DATE_PATTERN, "date")


def instant_or_null(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset, or return null if it is invalid."""
    return _cast_if_matching(text, _TIMESTAMP_PATTERN, "timestamp")


def is_text(value: Column) -> Column:
    """Return true if a ``variant`` field is a JSON string, null or missing."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
