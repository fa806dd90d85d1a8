"""Streaming jobs that append messages to tables with exactly-once semantics.

No job uses a watermark, so readings are stored even if they are late, early or duplicated.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, min_by, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import formatting
from sensorlake.operators import parsing
from sensorlake.operators.selection import build_time_range_filter
from sensorlake.schema import READING_KEY, READING, added_columns
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.scratch import cached
from sensorlake.sources.tables import Table

DEBUG_LINE = {"debug_line": "string"}
DELIVERY = {"log_offset": "bigint", **READING}


def start_ingest(
    messages: DataFrame, table: Table, checkpoint: Checkpoint
) -> StreamingQuery:
    """Start the main job: parse messages, drop invalid ones and append the readings to a table.

    Columns added to the table are populated from the numeric field of the same name.
    Each progress report includes `messages` and `rejected` counts in the `ingest` observation.
    """
    parsed = parse_for_table(table.create(), messages).observe(
        "ingest", count("*").alias("messages"), count("reject_reason").alias("rejected")
    )
    return table.append_stream(parsing.accepted(parsed), checkpoint)


def start_quarantine(
    messages: DataFrame, table: Table, checkpoint: Checkpoint
) -> StreamingQuery:
    """Append only the rejected messages, with their reasons. Complements `start_ingest`."""
    return table.append_stream(
        parsing.rejected(parsing.parse_messages(messages)), checkpoint
    )


def start_ingest_with_quarantine(
    messages: DataFrame,
    table: DayTable,
    quarantine_table: DayTable,
    checkpoint: Checkpoint,
) -> StreamingQuery:
    """Ingest readings and quarantine rejected messages with their reasons, parsing only once.

    The two tables commit sequentially. Each skips batches it has already committed,
    so a failure between the commits does not create duplicates.
    """

    def write_batch(parsed: DataFrame, batch: BatchId) -> None:
        with cached(parsed):
            table.append(parsing.accepted(parsed), batch)
            quarantine_table.append(parsing.rejected(parsed), batch)

    payload_if_rejected = when(isnotnull("reject_reason"), col("payload"))
    parsed = parse_for_table(table, messages).withColumn("payload", payload_if_rejected)
    return checkpoint.for_each_batch(parsed, write_batch)


def start_merge(
    messages: DataFrame, table: DayTable, checkpoint: Checkpoint
) -> StreamingQuery:
    """Start a query that runs `merge` on each micro-batch. The stream must be in log order."""
    return checkpoint.for_each_batch(messages, partial(merge, table))


def merge(table: DayTable, messages: DataFrame, batch: BatchId) -> None:
    """Run an insert-only merge: append the first delivery of each reading not yet in the table.

    Deduplicating against the table itself detects duplicates however late they arrive, even under
    a new checkpoint, and needs no streaming state. Each batch scans only the key columns within
    its time range. Spark knows the size of the cached batch and, if it is small, filters those
    rows with a broadcast join to avoid shuffling the table.
    """
    value_columns = [name for name in table.schema if name not in READING_KEY]
    earliest_values = (
        min_by(name, zeroifnull("log_offset")).alias(name) for name in value_columns
    )
    deduplicated = (
        parsing.accepted(parse_for_table(table, messages))
        .groupBy(*READING_KEY)
        .agg(*earliest_values)
    )
    if table.has_written(batch) or not table.days():
        table.append(table.clustered(deduplicated), batch)
        return
    with cached(deduplicated):
        existing = table.scan(table.days_in(deduplicated)).where(
            build_time_range_filter(deduplicated)
        )
        matched_keys = (
            existing.select(*READING_KEY)
            .distinct()
            .join(deduplicated, list(READING_KEY), "left_semi")
        )
        table.append(
            table.clustered(
                deduplicated.join(matched_keys, list(READING_KEY), "left_anti")
            ),
            batch,
        )


def start_debug_lines(
    readings: DataFrame, table: Table, checkpoint: Checkpoint
) -> StreamingQuery:
    """Append the `debug_lines` of a stream of readings to a table."""
    return table.append_stream(debug_lines(readings), checkpoint)


def start_debug_console(messages: DataFrame, checkpoint: Checkpoint) -> StreamingQuery:
    """Print all `debug_lines` for the messages, to monitor a running ingest.

    Lines are fetched one partition at a time to limit driver memory use on large batches.
    """

    def print_batch(lines: DataFrame, _: BatchId) -> None:
        for (line,) in lines.toLocalIterator():
            print(line)

    return checkpoint.for_each_batch(
        debug_lines(parsing.parse_valid_readings(messages)), print_batch
    )


def debug_lines(readings: DataFrame) -> DataFrame:
    """Return one `debug_line` per reading, skipping readings with a null in a displayed field."""
    complete_readings = readings.dropna(subset=list(READING_KEY)).where(
        "temperature IS NOT NULL"
    )
    return complete_readings.select(formatting.debug_line().alias("debug_line"))


def parse_for_table(table: Table, messages: DataFrame) -> DataFrame:
    """Parse messages into the schema of a readings table, including any added columns."""
    return parsing.parse_messages(
        messages, optional_numbers=added_columns(table.schema)
    )
