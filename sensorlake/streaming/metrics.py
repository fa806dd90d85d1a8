"""An ingest job that also maintains a table of throughput and rejection rate metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.clock import period_start
from sensorlake.operators import parsing
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.scratch import cached
from sensorlake.streaming.folding import AggregateView, IncrementalAggregation
from sensorlake.streaming.ingest import parse_for_table

_METRIC = {
    "window_start": "timestamp_ntz",
    "outcome": "string",
    "messages": "bigint",
    "payload_bytes": "bigint",
}


def ingest_metrics(
    window_duration: timedelta = timedelta(minutes=5),
) -> IncrementalAggregation:
    """Aggregate message count, bytes and share by arrival window and outcome.

    The outcome is either `accepted` or the reject reason.
    """

    def summarize(parsed: DataFrame) -> DataFrame:
        return parsed.groupBy(
            period_start("logged_at", window_duration).alias("window_start"),
            coalesce("reject_reason", lit("accepted")).alias("outcome"),
        ).agg(
            count("*").alias("messages"), F.sum("payload_bytes").alias("payload_bytes")
        )

    combine_sql = """
        SELECT window_start, outcome, sum(messages) AS messages, sum(payload_bytes) AS payload_bytes
        FROM {parts} GROUP BY ALL"""
    finalize_sql = """
        SELECT *, messages / sum(messages) OVER (PARTITION BY window_start) AS share FROM {parts}"""
    return IncrementalAggregation(
        _METRIC, "window_start", summarize, combine_sql, finalize_sql
    )


def start_ingest_with_metrics(
    messages: DataFrame, table: DayTable, metrics: AggregateView, checkpoint: Checkpoint
) -> StreamingQuery:
    """Ingest readings and update an `ingest_metrics` table after each batch, parsing only once."""

    def write_batch(parsed: DataFrame, batch: BatchId) -> None:
        with cached(parsed):
            table.append(parsing.accepted(parsed), batch)
            metrics.add(parsed, batch)

    messages_with_size = messages.withColumn(
        "payload_bytes", zeroifnull(octet_length("payload"))
    )
    return checkpoint.for_each_batch(
        parse_for_table(table, messages_with_size).drop("payload"), write_batch
    )
