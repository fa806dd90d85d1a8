"""Coerce JSON tokens (see `tokens`) to typed values. Missing fields always remain null.

Only timestamps are parsed strictly. Ids and numbers are parsed leniently, and invalid values become
zero. Those readings are stored and lower averages; `operators.audit.coercion_impact` measures this.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, replace, when

from sensorlake.functions import tokens

# Patterns for numeric strings, allowing leading and trailing characters up to U+0020.
_PADDING = r"[\x00-\x20]*+"
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?[dDfF]?"
_NUMERIC_STRING = rf"\A{_PADDING}[+-]?(?:{_DECIMAL}|NaN|Infinity){_PADDING}\z"
_INTEGER_STRING = rf"\A{_PADDING}[+-]?\d++{_PADDING}\z"

# An ISO-8601 date-time: a local part, optionally followed by an offset up to 18:00 and a zone name.
_LOCAL_PART = r"\d{4}-\d\d-\d\d[Tt](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{0,9})?)?"
_OFFSET = r"[Zz]|[+-](?:(?:0\d|1[0-7]):[0-5]\d(?::[0-5]\d)?|18:00(?::00)?)"
_ZONE_NAME = r"\[[^\]\s]+\]"
_ISO_DATE_TIME = rf"\A({_LOCAL_PART})(?:(?:{_OFFSET})(?:{_ZONE_NAME})?)?\z"


def as_text(token: Column) -> Column:
    """Return a string's content, '' for an object or array, or the JSON text of any other value."""
    return (
        when(tokens.is_string(token), tokens.get_string_content(token))
        .when(tokens.is_container(token), "")
        .otherwise(tokens.get_number_text(token))
    )


def parse_local_timestamp(text: Column) -> Column:
    """Parse the local part of an ISO-8601 date-time, truncated to microseconds; null if invalid.

    Any offset is dropped rather than applied, because the table stores the producer's local time.
    """
    local_part = regexp_extract(text, _ISO_DATE_TIME, 1)
    return replace(local_part, lit("t"), lit("T")).try_cast("timestamp_ntz")


def parse_json_number(token: Column) -> Column:
    """Parse a JSON number as a double. Return null for other JSON types."""
    return when(
        tokens.is_number(token), tokens.get_number_text(token).try_cast("double")
    )


def coerce_numeric_token(token: Column) -> Column:
    """Cast a JSON number or numeric string to a double. Return null for other values."""
    is_numeric_string = tokens.is_string(token) & token.rlike(_NUMERIC_STRING)
    return when(is_numeric_string, token.try_cast("double")).otherwise(
        parse_json_number(token)
    )


def as_double(token: Column) -> Column:
    """Coerce a token to a double: its numeric value, 1.0 for `true`, or 0.0 for other values."""
    return coalesce(coerce_numeric_token(token), (token == "true").cast("double"))


def as_long(token: Column) -> Column:
    """Cast integers directly to bigint to preserve precision; otherwise truncate `as_double`.

    NaN and values that overflow 64 bits become 0.
    """
    may_be_integer = ~tokens.is_string(token) | token.rlike(_INTEGER_STRING)
    return coalesce(
        when(may_be_integer, token.try_cast("bigint")),
        as_double(token).try_cast("bigint"),
        when(token.isNotNull(), 0),
    )
