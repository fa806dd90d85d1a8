"""Parse raw messages into typed readings, for both batch and streaming input.

Every function takes rows with a binary `payload` and preserves their other columns. Parsing is a
narrow stage inside the JVM: there is no shuffle or Python UDF, and no payload can fail the job.

Spark's typed JSON parser handles messages whose values all match their declared types. Only the
rest are parsed a second time, as tokens, and converted with the lenient rules in `coercion`.
The expressions are large and never change, so each is built once per process and cached.
"""

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    substring,
    when,
)

from sensorlake.functions import coercion, tokens
from sensorlake.functions.evaluation import evaluate_once
from sensorlake.schema import READING, WIRE_FIELDS, to_ddl

_COERCION_BY_TYPE = {
    "string": coercion.as_text,
    "double": coercion.as_double,
    "bigint": coercion.as_long,
}
# The typed parser populates this field when a message doesn't match the schema.
_CORRUPT_RECORD_COLUMN = "_misfit"


def parse_messages(
    messages: DataFrame, optional_numbers: Sequence[str] = ()
) -> DataFrame:
    """Add the five reading columns (null if rejected) and `reject_reason` (null if accepted).

    `optional_numbers` lists extra fields to parse into double columns. These columns are null
    unless the field is a JSON number, and they never cause a message to be rejected.
    """
    return with_reading(with_fields(messages, optional_numbers), optional_numbers).drop(
        "tokens"
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.where("reject_reason IS NULL")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that failed validation."""
    return parsed.where("reject_reason IS NOT NULL")


def parse_valid_readings(
    messages: DataFrame, optional_numbers: Sequence[str] = ()
) -> DataFrame:
    """Parse messages and drop the rejected ones, preserving offsets and arrival times."""
    return accepted(parse_messages(messages, optional_numbers)).drop(
        "payload", "reject_reason"
    )


def with_fields(messages: DataFrame, optional_numbers: Sequence[str] = ()) -> DataFrame:
    """Add `fields`: the top-level values in their declared types, each null only if absent.

    `fields` is null if the payload isn't a JSON object. `tokens` is also populated for messages
    that needed the fallback parse.
    """
    optional_fields = tuple(optional_numbers)
    typed = messages.withColumn("typed", _parse_typed_fields(optional_fields))
    tokenized = with_tokens(
        typed, (*WIRE_FIELDS, *optional_fields), only_if=~_is_fully_parsed()
    )
    return tokenized.withColumn("fields", _typed_or_coerced(optional_fields)).drop(
        "typed"
    )


def with_tokens(
    messages: DataFrame,
    names: Iterable[str] = WIRE_FIELDS,
    only_if: Column | bool = True,
) -> DataFrame:
    """Add `tokens`: the named top-level fields, or null if the payload isn't a JSON object."""
    return (
        messages.withColumn("members", when(lit(only_if), _parse_payload_members()))
        .withColumn("keys", tokens.reverse_keys(col("members")))
        .withColumn("tokens", _extract_field_tokens(tuple(names)))
        .drop("members", "keys")
    )


def token(name: str) -> Column:
    """Return a field's token from the column added by `with_tokens`."""
    return col("tokens")[name]


def with_reading(
    messages: DataFrame, optional_numbers: Sequence[str] = ()
) -> DataFrame:
    """Validate `fields` and replace it with the columns that `parse_messages` adds."""
    return (
        messages.withColumn("event_ts", _parse_event_time())
        .withColumn("reject_reason", _reject_reason())
        .withColumns(_values_if_accepted(tuple(optional_numbers)))
        .drop("fields")
    )


@cache
def _parse_typed_fields(optional_numbers: tuple[str, ...]) -> Column:
    schema = {
        **WIRE_FIELDS,
        **dict.fromkeys(optional_numbers, "double"),
        _CORRUPT_RECORD_COLUMN: "string",
    }
    options = {
        **tokens.STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    }
    return from_json(col("payload").cast("string"), to_ddl(schema), options)


@cache
def _is_fully_parsed() -> Column:
    """Check that the typed parser found a value of the declared type for every required field.

    It accepts any JSON value as a string, so an ID that looks like JSON needs the fallback parse.
    """
    typed = col("typed")
    is_parsed = typed[_CORRUPT_RECORD_COLUMN].isNull()
    for name in WIRE_FIELDS:
        is_parsed &= typed[name].isNotNull()
    return is_parsed & ~substring(typed["device_id"], 1, 1).isin("{", "[", '"')


@cache
def _parse_payload_members() -> Column:
    return tokens.parse_object_members(col("payload"))


@cache
def _extract_field_tokens(names: tuple[str, ...]) -> Column:
    members, keys = col("members"), col("keys")
    fields = struct(
        *(tokens.get_field_token(members, keys, name).alias(name) for name in names)
    )
    return evaluate_once(when(members.isNotNull(), fields))


@cache
def _typed_or_coerced(optional_numbers: tuple[str, ...]) -> Column:
    coerced = struct(
        *(
            _COERCION_BY_TYPE[dtype](token(name)).alias(name)
            for name, dtype in WIRE_FIELDS.items()
        ),
        *(
            coercion.parse_json_number(token(name)).alias(name)
            for name in optional_numbers
        ),
        lit(None).alias(_CORRUPT_RECORD_COLUMN),
    )
    return evaluate_once(
        when(_is_fully_parsed(), col("typed")).when(isnotnull("tokens"), coerced)
    )


@cache
def _parse_event_time() -> Column:
    return evaluate_once(coercion.parse_local_timestamp(col("fields.timestamp")))


@cache
def _reject_reason() -> Column:
    """Return a message's first validation error in field order, or null if it is valid."""
    fields = col("fields")
    reason = when(fields.isNull(), "malformed_json")
    for name in WIRE_FIELDS:
        reason = reason.when(fields[name].isNull(), f"missing_{name}")
        if name == "timestamp":
            reason = reason.when(isnull("event_ts"), "bad_timestamp")
    return reason


@cache
def _values_if_accepted(optional_numbers: tuple[str, ...]) -> dict[str, Column]:
    values = {name: col("fields")[name] for name in (*READING, *optional_numbers)}
    values["event_ts"] = col("event_ts")
    return {
        name: when(isnull("reject_reason"), value) for name, value in values.items()
    }
