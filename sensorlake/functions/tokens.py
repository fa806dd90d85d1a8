"""Represent top-level JSON values as *tokens*: strings that preserve the original JSON type.

A typed `from_json` returns null for a missing field, a JSON null and a quoted number, but
ingestion handles each differently. A token is

* SQL null for a missing field,
* a space followed by the content for a JSON string,
* the JSON text for any other value: `null`, `true`, `21.5`, `[1]`, `{"a":1}`.

Strings are marked by inserting a space after every unescaped double quote before parsing. After a
closing quote it is insignificant whitespace; after an opening quote it prefixes the string.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    create_map,
    element_at,
    from_json,
    lit,
    make_valid_utf8,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    reverse,
    substr,
    substring,
    try_element_at,
    when,
)

STRING_MARKER = " "
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_UP_TO_UNESCAPED_QUOTE = r'(?s)\G(?:[^"\\]++|\\.)*+"'
# Spark's JSON reader rejects field names over 50,000 bytes, so truncate long ones to 8,000 characters.
_MAX_FIELD_NAME_LENGTH = 49_000
_JSON_STRING_CHAR = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_FIELD_NAME_TRUNCATION_PATTERN = rf'(?s)\G(?:([^"]*+"{_JSON_STRING_CHAR}{{8000}}+){_JSON_STRING_CHAR}*+(?="\s*:)|([^"]*+"(?:[^"\\]++|\\.)*+))"'
_JSON_TYPE_BY_FIRST_CHAR = {
    STRING_MARKER: "string",
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def decode_utf8(payload: Column) -> Column:
    """Decode UTF-8, replacing invalid bytes with U+FFFD where `decode` would fail the job."""
    return make_valid_utf8(payload.cast("string"))


def parse_object_members(payload: Column) -> Column:
    """Parse the strict JSON object at the start of a payload, or return null if there is none.

    The result is a map that preserves duplicate keys. Keys are string tokens. Pass values through
    `to_value_token`. Spark's JSON reader already replaces invalid bytes with U+FFFD.
    """
    text = payload.cast("string")
    is_long = octet_length(payload) > _MAX_FIELD_NAME_LENGTH
    truncated = when(
        is_long, regexp_replace(text, _FIELD_NAME_TRUNCATION_PATTERN, '$1$2"')
    ).otherwise(text)
    marked = when(
        is_long | text.contains("\\"),
        regexp_replace(truncated, _UP_TO_UNESCAPED_QUOTE, "$0" + STRING_MARKER),
    ).otherwise(replace(text, lit('"'), lit('"' + STRING_MARKER)))
    return from_json(marked, "map<string, string>", STRICT_JSON_OPTIONS)


def reverse_keys(members: Column) -> Column:
    """Reverse the keys from `parse_object_members` so lookups find a key's last occurrence."""
    return reverse(map_keys(members))


def to_value_token(value: Column) -> Column:
    """Convert a map value from `parse_object_members` to a token."""
    return coalesce(value, lit("null"))


def get_field_token(members: Column, reversed_keys: Column, name: str) -> Column:
    """Look up a field's token by exact name, using the keys from `reverse_keys`."""
    position_from_end = array_position(reversed_keys, STRING_MARKER + name).cast("int")
    return when(
        position_from_end > 0,
        to_value_token(element_at(map_values(members), -position_from_end)),
    )


def get_string_content(token: Column) -> Column:
    """Return the content of a string token without its marker."""
    return substr(token, lit(len(STRING_MARKER) + 1))


def is_string(token: Column) -> Column:
    """Check whether the token is a JSON string."""
    return token.startswith(STRING_MARKER)


def is_number(token: Column) -> Column:
    """Check whether the token is a JSON number."""
    return ~substring(token, 1, 1).isin(*_JSON_TYPE_BY_FIRST_CHAR)


def is_container(token: Column) -> Column:
    """Check whether the token is a JSON object or array."""
    return token.startswith("{") | token.startswith("[")


def get_number_text(token: Column) -> Column:
    """Return a number token's text unquoted, since Spark writes double overflow as `"Infinity"`."""
    return replace(token, lit('"'))


def kind(token: Column) -> Column:
    """Return the token's type: absent, null, string, number, boolean, object or array."""
    type_map = create_map(
        *map(lit, chain.from_iterable(_JSON_TYPE_BY_FIRST_CHAR.items()))
    )
    fallback_type = when(token.isNull(), "absent").otherwise("number")
    return coalesce(try_element_at(type_map, substring(token, 1, 1)), fallback_type)
