"""Jobs that apply individual parsing rules to the full log and audit its contents.

The single-rule jobs show how a field is parsed even when the message is rejected because of a
different field, which is useful for debugging device firmware.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, is_valid_utf8, isnotnull, when

from sensorlake.functions import coercion, tokens
from sensorlake.operators import audit, batteries, delays, fleet, parsing
from sensorlake.operators.parsing import token
from sensorlake.schema import READING, WIRE_FIELDS, conform_to_schema
from sensorlake.sources.datasets import MESSAGES, READINGS


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into a typed reading or a reject reason.

    This is a dry run of the ingest, which applies the same expressions to its stream.
    """
    parsed_df = parsing.parse_messages(MESSAGES.read(spark, data_dir))
    return parsed_df.select("log_offset", *READING, "reject_reason")


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's valid readings in the declared schema, without persisting them."""
    return conform_to_schema(
        parsing.parse_valid_readings(MESSAGES.read(spark, data_dir))
    )


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages rejected by each rule and locate the first and last occurrence."""
    return audit.rejects_by_reason(MESSAGES.read(spark, data_dir))


def rejects_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected messages by device to identify faulty firmware."""
    return audit.rejects_by_sender(MESSAGES.read(spark, data_dir))


def decode_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload to a string and flag whether it was valid UTF-8."""
    payload = col("payload")
    return MESSAGES.read(spark, data_dir).select(
        "log_offset",
        tokens.decode_utf8(payload).alias("payload_text"),
        is_valid_utf8(payload.cast("string")).alias("was_valid"),
    )


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each payload is a JSON object, and the JSON type of each required field.

    An `absent` field causes the message to be rejected, while a `null` field is coerced.
    """
    is_well_formed = isnotnull("tokens")
    type_cols = {
        f"{name}_kind": when(is_well_formed, tokens.kind(token(name)))
        for name in WIRE_FIELDS
    }
    tokenized_df = parsing.with_tokens(MESSAGES.read(spark, data_dir)).withColumns(
        type_cols
    )
    return tokenized_df.select(
        "log_offset", is_well_formed.alias("well_formed"), *type_cols
    )


def coerce_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each message's device id, where present, to a string regardless of its JSON type."""
    return _fields(spark, data_dir, "device_id").dropna()


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message's timestamp, where present, as local time; null if it is not ISO-8601."""
    event_ts = coercion.parse_local_timestamp(col("timestamp")).alias("event_ts")
    return _fields(spark, data_dir, "timestamp").dropna().select("log_offset", event_ts)


def coerce_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each JSON object's measures to doubles: 0.0 if invalid, and null only if absent."""
    return _fields(spark, data_dir, "temperature", "humidity")


def coerce_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce each message's record id, where present, to a 64-bit integer; 0 if invalid."""
    return _fields(spark, data_dir, "record_id").dropna()


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the field names and JSON types that producers sent on each day.

    The ingest ignores unknown fields, so use this report to spot changes from new firmware.
    """
    return audit.schema_drift(MESSAGES.read(spark, data_dir))


def coercion_impact_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much temperatures defaulted during coercion bias each device's average.

    In the table, a 0.0 substituted for a malformed value is indistinguishable from a measured
    0.0, so this has to read the log.
    """
    return audit.coercion_impact(MESSAGES.read(spark, data_dir))


def reconcile_log_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings from the log that are missing or duplicated in the table.

    Run this before the log expires, while `merge_new_readings` can still backfill missing rows.
    """
    return audit.reconcile(
        MESSAGES.read(spark, data_dir), READINGS.read(spark, data_dir)
    )


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly lag between event time and log arrival, to reveal network problems."""
    return delays.lag_by_hour(MESSAGES.read(spark, data_dir))


def out_of_order_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much each device's readings arrived out of order.

    Use this to size the grace period needed before a window's aggregates can be finalized.
    """
    return delays.out_of_order_stats_by_device(MESSAGES.read(spark, data_dir))


def redelivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize redelivery delays, which show how long consumers must keep deduplication state."""
    return delays.summarize_redeliveries(MESSAGES.read(spark, data_dir))


def clock_offset_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's clock offset from the log to find clocks that need correcting."""
    return delays.estimate_clock_offsets(MESSAGES.read(spark, data_dir))


def repair_wrong_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the true event time of readings misdated by a clock reset (e.g. to 1970).

    Their measures are valid, but their original timestamps exclude them from every report.
    """
    return delays.estimate_event_times(MESSAGES.read(spark, data_dir))


def device_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every known device as new in the log, still active, or no longer in the log."""
    log_readings = parsing.parse_valid_readings(MESSAGES.read(spark, data_dir))
    return fleet.build_device_inventory(READINGS.read(spark, data_dir), log_readings)


def battery_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each device's remaining battery life in days, to plan replacements in time."""
    readings = parsing.parse_valid_readings(
        MESSAGES.read(spark, data_dir), optional_numbers=["battery"]
    )
    return batteries.forecast_battery_life(readings)


def _fields(spark: SparkSession, data_dir: str, *field_names: str) -> DataFrame:
    """Select `log_offset` and the given fields from every payload that is a JSON object."""
    parsed_df = parsing.with_fields(MESSAGES.read(spark, data_dir)).where(
        "fields IS NOT NULL"
    )
    return parsed_df.select("log_offset", *(f"fields.{name}" for name in field_names))
