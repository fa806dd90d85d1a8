"""Format typed values as text: timestamps, measurements, JSON messages and debug lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    length,
    lit,
    lpad,
    replace,
    rint,
    rpad,
    signum,
    struct,
    substring,
    substring_index,
    to_json,
    when,
)

# Producer message and debug line formats. Consumers depend on the exact text.
_PRODUCER_MESSAGE_FORMAT = '{"device_id": "%s", "timestamp": "%s", "temperature": %s, "humidity": %s, "record_id": %s}'
_DEBUG_LINE_FORMAT = "DEBUG POJO: ID=%s, TS=%s, Temp=%.1f, RecordID=%d"

# At or above this magnitude, doubles are over 0.01 apart, so rounding to two decimals is a no-op.
_HUNDREDTHS_PRECISION_LIMIT = 2.0**46


def iso_timestamp(timestamp: Column) -> Column:
    """Format as YYYY-MM-DDTHH:MM:SS, with six fractional digits if the fraction is nonzero."""
    seconds, fraction = _format_iso_parts(timestamp)
    return when(fraction.isNull(), seconds).otherwise(
        concat(seconds, lit("."), rpad(fraction, 6, "0"))
    )


def format_shortest_iso_timestamp(timestamp: Column) -> Column:
    """Format as ISO-8601 with minute, second, millisecond or microsecond precision, as needed."""
    seconds, fraction = _format_iso_parts(timestamp)
    digits = when(length(fraction) <= 3, 3).otherwise(6)
    return (
        when(
            fraction.isNotNull(), concat(seconds, lit("."), rpad(fraction, digits, "0"))
        )
        .when(seconds.endswith(":00"), substring_index(seconds, ":", 2))
        .otherwise(seconds)
    )


def round_to_hundredths(value: Column) -> Column:
    """Round a double's exact binary value to two decimals, ties to even.

    Spark's `round` and `bround` use the decimal string representation instead, so they round
    2.675, which is stored as 2.67499..., to 2.68.
    """
    integer_part, hundredths = _split_whole_and_hundredths(value)
    rounded = signum(value) * (integer_part * 100 + hundredths) / 100
    without_negative_zero = rounded + 0.0
    return when(
        F.abs(value) < _HUNDREDTHS_PRECISION_LIMIT, without_negative_zero
    ).otherwise(value)


def format_hundredths(value: Column) -> Column:
    """Format a finite result of `round_to_hundredths` with one or two decimals and no exponent."""
    integer_part, hundredths = _split_whole_and_hundredths(value)
    digits = coalesce(
        integer_part.try_cast("bigint").cast("string"),
        format_string("%.0f", integer_part),
    )
    decimals = lpad(hundredths.cast("int").cast("string"), 2, "0")
    return concat(
        when(value < 0, "-").otherwise(""),
        digits,
        lit("."),
        substring(decimals, 1, when(decimals.endswith("0"), 1).otherwise(2)),
    )


def format_producer_message() -> Column:
    """Serialize a normalized sample in the exact producer format. Its id must not need escaping."""
    return format_string(
        _PRODUCER_MESSAGE_FORMAT,
        "device_id",
        iso_timestamp(col("event_ts")),
        format_hundredths(col("temperature")),
        format_hundredths(col("humidity")),
        "record_id",
    )


def format_lossless_message() -> Column:
    """Serialize a reading without nulls as one line of strict JSON that round-trips exactly.

    JSON has no NaN or infinity, so these are written as strings, which ingestion parses as numbers.
    """
    timestamp = iso_timestamp(col("event_ts")).alias("timestamp")
    return to_json(
        struct("device_id", timestamp, "temperature", "humidity", "record_id")
    )


def debug_line() -> Column:
    """Format a reading as a debug line for monitoring. Humidity is omitted."""
    timestamp = format_shortest_iso_timestamp(col("event_ts"))
    return format_string(
        _DEBUG_LINE_FORMAT, "device_id", timestamp, "temperature", "record_id"
    )


def _format_iso_parts(timestamp: Column) -> tuple[Column, Column]:
    """Return ISO text up to the seconds, and the fraction without trailing zeros (null if none)."""
    text = replace(timestamp.cast("string"), lit(" "), lit("T"))
    fraction = when(text.contains("."), substring_index(text, ".", -1))
    return substring_index(text, ".", 1), fraction


def _split_whole_and_hundredths(value: Column) -> tuple[Column, Column]:
    """Split the absolute value into its integer part and a fraction rounded to 0..100 hundredths.

    Floating-point rounding can make `fraction * 100` end in .5 when the exact product does not.
    The fraction's high and low bits each multiply exactly, which recovers the rounding error.
    The sign of that error breaks the apparent tie.
    """
    magnitude = F.abs(value)
    fraction = magnitude % 1.0
    low_bits = fraction % 2.0**-26
    product = fraction * 100
    error = ((fraction - low_bits) * 100 - product) + low_bits * 100
    tie_breaker = when(product % 1.0 == 0.5, signum(error) / 4).otherwise(0.0)
    return magnitude - fraction, rint(product + tie_breaker)
