"""Column expressions for message payloads, which are expected to be UTF-8 JSON but may be malformed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    from_json,
    make_valid_utf8,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from gustline.functions.columns import as_column
from gustline.functions.numbers import finite_or_null
from gustline.functions.times import utc_text
from gustline.schemas import READING_TYPES

# The hub rejects messages above this size, including batched messages.
MAX_MESSAGE_BYTES = 256 * 1024

_STRICT_JSON = {"allowSingleQuotes": "false"}


def payload_text(payload: Column | str) -> Column:
    """Decode a payload as UTF-8, replacing invalid bytes with U+FFFD."""
    return make_valid_utf8(as_column(payload).cast("string"))


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's SHA-256 digest, which replaces up to 256 KB of data in shuffles and streaming state."""
    return unhex(sha2(payload, 256))


def may_contain(payload: Column | str, *substrings: str) -> Column:
    """Return false if the JSON cannot contain any of the substrings, which must be letters, digits and hyphens.

    A substring search is much cheaper than parsing. A Unicode escape could encode the same substring
    differently, so payloads with one always pass this prefilter.
    """
    raw_json = as_column(payload).cast("string")
    return reduce(
        or_, (raw_json.contains(substring) for substring in (*substrings, "\\u"))
    )


def _wire_schema(
    fields: Sequence[str], types: Mapping[str, str] = READING_TYPES
) -> str:
    """Build the struct DDL for the serialized fields. JSON has no timestamp type, so `timestamp` is a string."""
    types = {**types, "timestamp": "string"}
    return f"struct<{', '.join(f'{field}: {types[field]}' for field in fields)}>"


def _from_json(payload: Column | str, ddl: str, **options: str) -> Column:
    # Spark returns partial results for some payloads truncated inside a nested value, so null those out first.
    text = as_column(payload).cast("string")
    has_closing_bracket = (
        text.endswith("}") | text.endswith("]") | text.rlike(r"[}\]]\s+\z")
    )
    return from_json(when(has_closing_bracket, text), ddl, {**_STRICT_JSON, **options})


def json_fields(
    payload: Column | str,
    fields: Sequence[str],
    types: Mapping[str, str] = READING_TYPES,
) -> Column:
    """Parse the given fields of a JSON object into a struct; fields that are missing or of the wrong type are null."""
    return _from_json(payload, _wire_schema(fields, types))


def json_elements(payload: Column | str, fields: Sequence[str]) -> Column:
    """Parse a JSON batch into an array of structs with the given fields; a single object is a batch of one.

    Returns null if the payload is truncated, is not JSON, or contains elements other than objects and nulls.
    """
    return _from_json(payload, f"array<{_wire_schema(fields)}>")


def json_members(payload: Column | str) -> Column:
    """Parse a JSON object's top-level fields into a map from name to variant; return null for other payloads."""
    return _from_json(payload, "map<string, variant>")


def is_json_object(payload: Column | str) -> Column:
    """Check whether the payload is a single, complete JSON object."""
    parsed = _from_json(
        payload, "unparsed string", columnNameOfCorruptRecord="unparsed"
    )
    return parsed.isNotNull() & parsed["unparsed"].isNull()


def json_type(sql_type: Column) -> Column:
    """Map a SQL type returned by `schema_of_variant` to its JSON type name."""
    return (
        when(sql_type == "STRING", "string")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type == "VOID", "null")
        .when(sql_type.startswith("OBJECT"), "object")
        .when(sql_type.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def to_payload(signals: Sequence[str]) -> Column:
    """Serialize the row's `timestamp`, `deviceId` and signals as a device JSON payload.

    Strict JSON has no NaN or infinity, so these are written as null.
    """
    signal_cols = [
        (finite_or_null(name) if READING_TYPES[name] == "double" else col(name)).alias(
            name
        )
        for name in signals
    ]
    message = struct(utc_text("timestamp").alias("timestamp"), "deviceId", *signal_cols)
    return to_json(message, {"ignoreNullFields": "false"})
