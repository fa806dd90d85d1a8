"""Recover quarantined messages whose only error is a timestamp in a known alternative format."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    overlay,
    struct,
    substring,
    when,
    zeroifnull,
)

from sensorlake.functions import formatting, tokens
from sensorlake.functions.clock import EPOCH, interval, timestamp_ntz_literal
from sensorlake.operators import parsing
from sensorlake.schema import READING, added_columns
from sensorlake.sources.checkpoints import BatchId
from sensorlake.sources.day_table import DayTable, source_folder
from sensorlake.sources.scratch import materialize

REPAIR_SCHEMA = {"log_offset": "bigint", "repair": "string", **READING}
LISTED_REPAIR_SCHEMA = {**REPAIR_SCHEMA, "source": "string", "run": "int"}

_DATE_LENGTH = len("YYYY-MM-DD")
# The unit of a Unix timestamp is inferred from its number of digits.
_EPOCH_FORMATS = {
    "epoch_seconds": (10, timedelta(seconds=1)),
    "epoch_millis": (13, timedelta(milliseconds=1)),
}


def with_repairs(
    rejected: DataFrame, optional_numbers: Sequence[str] = ()
) -> DataFrame:
    """Reparse messages with normalized timestamps, adding the reading columns and `repair`.

    `repair` is `space`, `epoch_seconds` or `epoch_millis`. It and the reading columns are null
    unless the normalized message passes all the standard validation rules.
    """
    messages = rejected.withColumnRenamed("reject_reason", "first_reason")
    normalized = (
        parsing.with_tokens(
            parsing.with_fields(messages, optional_numbers), ["timestamp"]
        )
        .withColumn("fix", _repair_timestamp(parsing.token("timestamp")))
        .withColumn("fields", col("fields").withField("timestamp", col("fix.text")))
    )
    return (
        parsing.with_reading(normalized, optional_numbers)
        .withColumn("repair", when(isnull("reject_reason"), col("fix.name")))
        .drop("fix", "tokens", "reject_reason")
        .withColumnRenamed("first_reason", "reject_reason")
    )


def reprocess(quarantine: DayTable, readings: DayTable, repairs: DayTable) -> None:
    """Move repairable messages from `quarantine` to `readings`, and log them in `repairs`.

    The log is written first, with the `run` number and the quarantine's `source` folder, so that
    after a failure the next run can finish the append without logging the same messages again.
    """
    extra_columns = added_columns(readings.schema)
    for name in extra_columns:
        repairs.add_column(name, readings.schema[name])

    def append_to_readings(run: int) -> None:
        readings.append(
            repairs.read().where(col("run") == run), BatchId("repairs", run)
        )

    def apply_repairs(rejected: DataFrame) -> DataFrame:
        reparsed = materialize(
            with_repairs(rejected.withColumn("source", source_folder()), extra_columns)
        )
        logged = repairs.read().drop("run")
        new_repairs = (
            reparsed.where("repair IS NOT NULL")
            .select(logged.columns)
            .exceptAll(logged)
        )
        if not new_repairs.isEmpty():
            repairs.append(
                new_repairs.withColumn("run", lit(last_run + 1)),
                BatchId("repairs", last_run + 1),
            )
            append_to_readings(last_run + 1)
        return reparsed.where("repair IS NULL")

    if last_run := repairs.read().agg(zeroifnull(F.max("run"))).first()[0]:
        repairs.publish(BatchId("repairs", last_run))
        append_to_readings(last_run)
    candidates = with_repairs(
        quarantine.read().where("reject_reason = 'bad_timestamp'")
    )
    if days := quarantine.days_in(candidates.where("repair IS NOT NULL")):
        quarantine.rewrite(apply_repairs, days)


def _repair_timestamp(token: Column) -> Column:
    """Return the repair `name` and normalized `text` for a timestamp token; null if none applies."""

    def build_repair(name: str, text: Column) -> Column:
        return struct(lit(name).alias("name"), text.alias("text"))

    text = tokens.get_string_content(token)
    has_space = tokens.is_string(token) & (substring(text, _DATE_LENGTH + 1, 1) == " ")
    repair = when(
        has_space, build_repair("space", overlay(text, lit("T"), _DATE_LENGTH + 1))
    )
    for name, (digits, unit) in _EPOCH_FORMATS.items():
        timestamp = timestamp_ntz_literal(EPOCH) + token.cast("bigint") * interval(unit)
        matches_format = token.rlike(rf"\A\d{{{digits}}}\z")
        repair = repair.when(
            matches_format, build_repair(name, formatting.iso_timestamp(timestamp))
        )
    return repair
