"""Jobs that ingest messages as readings and publish readings as messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sensorlake.functions import formatting, tokens
from sensorlake.operators import audit, parsing, publishing
from sensorlake.plans.workspace import Workspace
from sensorlake.schema import MESSAGE, READING
from sensorlake.sources import archives
from sensorlake.sources.datasets import ARCHIVES, MESSAGES, READINGS, SAMPLES
from sensorlake.sources.tables import CatalogTable
from sensorlake.streaming.ingest import (
    DEBUG_LINE,
    merge,
    start_debug_lines,
    start_ingest,
)


def ingest_readings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the message log into a table, writing one row per valid message.

    This is the main job. Invalid messages are dropped without failing it, and late or duplicate
    readings are written like any others. Use a `Deployment` to run it on any topic and catalog.
    """
    deployment = Workspace(spark, store).deployment(MESSAGES.log(data_dir))
    deployment.run_ingest(spark)
    return deployment.readings_table(spark).read()


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the log and return the quarantined messages with their reject reasons.

    Every message is written to exactly one of the two tables, so invalid messages remain
    available for inspection.
    """
    deployment = Workspace(spark, store).deployment(
        MESSAGES.log(data_dir), quarantine="quarantine"
    )
    deployment.run_ingest(spark)
    rejected_df = deployment.quarantine_table(spark).read()
    payload_text = tokens.decode_utf8(col("payload")).alias("payload_text")
    return rejected_df.select("log_offset", payload_text, "reject_reason")


def ingest_with_debug_lines(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the log with debug output enabled and return one debug line per stored reading."""
    deployment = Workspace(spark, store).deployment(
        MESSAGES.log(data_dir), debug_table="debug"
    )
    deployment.run_ingest(spark)
    return deployment.debug_lines_table(spark).read()


def merge_new_readings(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge the log into the readings table, inserting only missing readings.

    Use this to restart safely after losing a checkpoint, when a regular ingest would duplicate
    everything still retained in the log.
    """
    workspace = Workspace(spark, store)
    table = workspace.table_holding(READINGS.read(spark, data_dir))
    log = MESSAGES.log(data_dir)
    log.for_each_range(
        spark, workspace.checkpoint(), partial(merge, table)
    ).awaitTermination()
    return table.read()


def land_raw_messages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Land every message byte for byte in a raw table and report hourly traffic.

    The log is only retained for days. The raw table never expires, so `rebuild_from_raw_messages`
    can always reprocess the full history.
    """
    return audit.traffic_by_hour(
        _ingest_raw_messages(Workspace(spark, store), data_dir).read()
    )


def rebuild_from_raw_messages(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Land the log in a raw table and build the readings table from that table alone.

    Produces the same rows as `ingest_readings`, even for messages that have expired from the log.
    """
    workspace = Workspace(spark, store)
    raw_table = _ingest_raw_messages(workspace, data_dir)
    table = workspace.table()
    start_ingest(
        raw_table.stream(), table, workspace.checkpoint("rebuild")
    ).awaitTermination()
    return table.read()


def backfill_from_archives(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Extract the archives to JSON Lines files and load them through the streaming ingest.

    This applies the same validation rules to historical and new messages. Rerunning on the same
    store loads only new uploads, so nothing is loaded twice.
    """
    workspace = Workspace(spark, store)
    deployment = workspace.deployment(workspace.topic())
    archives.extract_archives(ARCHIVES.read(spark, data_dir), workspace.topic())
    deployment.run_ingest(spark)
    return deployment.readings_table(spark).read()


def format_debug_line(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Stream the stored readings to a table of debug lines for operators to monitor."""
    workspace = Workspace(spark, store)
    debug_table = workspace.table("debug_lines", DEBUG_LINE)
    readings = READINGS.stream(spark, data_dir)
    start_debug_lines(readings, debug_table, workspace.checkpoint()).awaitTermination()
    return debug_table.read()


def shape_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert samples to the producer format: named, rounded to two decimals and numbered."""
    return publishing.samples_to_readings(SAMPLES.read(spark, data_dir))


def format_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each sample's timestamp as the ISO-8601 string used in its message."""
    timestamp_text = formatting.iso_timestamp(col("sampled_at")).alias("timestamp_text")
    return SAMPLES.read(spark, data_dir).select("sample_id", timestamp_text)


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each complete stored reading as one line of strict JSON."""
    return publishing.readings_to_messages(READINGS.read(spark, data_dir))


def publish_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples in the producer format and return the messages written to the topic.

    Use this to send a backlog of measurements in bulk. Samples with a missing measure are skipped.
    """
    topic = Workspace(spark).topic()
    topic.publish(publishing.samples_to_messages(SAMPLES.read(spark, data_dir)))
    return topic.read(spark).select(tokens.decode_utf8(col("payload")).alias("message"))


def republish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored readings and return each message with its parsed reading.

    The round trip is lossless, so another deployment can rebuild the table from the topic.
    """
    topic = Workspace(spark).topic()
    topic.publish(publishing.readings_to_messages(READINGS.read(spark, data_dir)))
    received_df = parsing.with_fields(topic.read(spark)).withColumns(
        {
            "message": tokens.decode_utf8(col("payload")),
            "timestamp_text": col("fields.timestamp"),
        }
    )
    return parsing.with_reading(received_df).select(
        "message", "timestamp_text", *READING
    )


def end_to_end_device_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the samples, ingest them and query the table for per-device averages.

    This exercises the entire pipeline, which makes it a good smoke test for a new cluster.
    """
    workspace = Workspace(spark)
    deployment = workspace.deployment(workspace.topic())
    deployment.topic.publish(
        publishing.samples_to_messages(SAMPLES.read(spark, data_dir))
    )
    deployment.run_ingest(spark)
    table_name = deployment.namespace.qualified(deployment.table)
    spark.catalog.refreshTable(table_name)
    return spark.sql(
        "SELECT device_id, count(*) AS readings, avg(temperature) AS avg_temperature"
        f" FROM {table_name} GROUP BY device_id"
    )


def _ingest_raw_messages(workspace: Workspace, data_dir: str) -> CatalogTable:
    """Stream the log into the raw messages table and return the table once it has caught up."""
    raw_table = workspace.table("raw_messages", MESSAGE)
    log = MESSAGES.stream(workspace.spark, data_dir)
    raw_table.append_stream(log, workspace.checkpoint("landing")).awaitTermination()
    return raw_table
