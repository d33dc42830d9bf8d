"""Strict JSON parsing.

Spark's parser stops after the first value, so it accepts trailing data such as that left in a
partially overwritten file. To detect this, the input is wrapped in an array between two sentinels.
Both are parsed at their expected positions only if the input is exactly one complete value. The
sentinel is a hash of the input, so the input cannot spoof it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def is_json_value(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON value of any type. Null returns false."""
    return _parse_with_sentinels(
        text, "string", "%s", lambda element: element
    ).isNotNull()


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse ``text`` as exactly one JSON object with schema ``fields_ddl``, or return null.

    Fields may be null or absent, and undeclared keys are ignored.
    """
    element_type = f"struct<{fields_ddl}, _seal string>"
    items = _parse_with_sentinels(
        text, element_type, '{"_seal":%s}', lambda element: element["_seal"]
    )
    return F.get(items, 1)


def _parse_with_sentinels(
    text: Column,
    element_type: str,
    sentinel_format: str,
    get_sentinel: Callable[[Column], Column],
) -> Column:
    """Return the parsed array ``[sentinel, value, sentinel]``, or null if validation fails."""
    sentinel = F.xxhash64(text).cast("string")
    sentinel_json = F.format_string(sentinel_format, sentinel)
    wrapped = F.concat(
        F.lit('{"items":['),
        sentinel_json,
        F.lit(","),
        text,
        F.lit(","),
        sentinel_json,
        F.lit("]}"),
    )
    parsed = F.from_json(
        wrapped, f"items array<{element_type}>, rejected string", _STRICT_JSON_OPTIONS
    )

    def is_valid(result: Column) -> Column:
        first_ok, last_ok = (
            get_sentinel(F.get(result["items"], index)) == sentinel for index in (0, 2)
        )
        return (
            result["rejected"].isNull()
            & (F.array_size(result["items"]) == 3)
            & first_ok
            & last_ok
        )

    return F.get(F.filter(F.array(parsed), is_valid), 0)["items"]
