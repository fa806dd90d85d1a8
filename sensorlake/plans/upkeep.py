"""Table maintenance jobs: data repair, retention, compaction, schema evolution and history."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, try_divide

from sensorlake.functions.clock import timestamp_ntz_literal
from sensorlake.functions.measures import finite_or_null
from sensorlake.operators import changes, maintenance, parsing, quality, quarantine
from sensorlake.plans.workspace import Workspace, split_by_range
from sensorlake.schema import REJECTED_MESSAGE
from sensorlake.sources.datasets import CORRECTIONS, MESSAGES, READINGS
from sensorlake.streaming.ingest import start_ingest, start_ingest_with_quarantine


def deduplicate_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the readings into a table and rewrite it without exact duplicates.

    This removes duplicates caused by replays and retries. Rows that differ in any column are kept.
    """
    table = Workspace(spark, store).table_holding(READINGS.read(spark, data_dir))
    maintenance.deduplicate(table)
    return table.read()


def apply_corrections(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Load the readings into a table and apply the correction feed's upserts and deletes.

    All day partitions are staged before any is swapped in, and each swap is atomic for readers.
    Reapplying the feed is idempotent and completes a partially failed run.
    """
    table = Workspace(spark, store).table_holding(READINGS.read(spark, data_dir))
    maintenance.apply_corrections(table, CORRECTIONS.read(spark, data_dir))
    return table.read()


def table_changes_from_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the corrections and return the net changes as a change feed for table replicas."""
    table = Workspace(spark).table_holding(READINGS.read(spark, data_dir))
    return maintenance.apply_corrections(table, CORRECTIONS.read(spark, data_dir))


def compact_table(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
    num_appends: int = 12,
) -> DataFrame:
    """Append the readings in batches, compact the table, and report rows and files per day.

    Frequent commits create many small files, which slow every scan. Compaction changes no rows.
    """
    table = Workspace(spark).day_table()
    for batch_df in split_by_range(
        READINGS.read(spark, data_dir), "record_id", num_appends
    ):
        table.append(batch_df)
    pre_compaction_scan = table.scan()
    maintenance.compact(table, target_bytes)
    return maintenance.build_layout_report(table, pre_compaction_scan)


def expire_old_readings(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    cutoff_date: date = date(2025, 3, 8),
) -> DataFrame:
    """Replace old readings with daily summaries and report daily device metrics across both tiers.

    Expired raw rows are removed from the table and catalog. Long-term counts and means are preserved.
    """
    workspace = Workspace(spark, store)
    table = workspace.table_holding(READINGS.read(spark, data_dir))
    summaries = workspace.day_table(
        "summaries", maintenance.DAILY_SUMMARY_SCHEMA, "event_day"
    )
    maintenance.expire(table, summaries, cutoff_date)
    return maintenance.compute_daily_metrics_across_tiers(table, summaries)


def maintain_live_table(
    spark: SparkSession,
    data_dir: str,
    pause_date: date = date(2025, 3, 17),
    cutoff_date: date = date(2025, 3, 15),
    target_bytes: int = maintenance.TARGET_FILE_BYTES,
) -> DataFrame:
    """Pause the main ingest for table maintenance, resume it, and report metrics across both tiers.

    Ingestion pauses at the start of `pause_date`, based on `logged_at`. During the pause, the table
    is deduplicated, readings before `cutoff_date` are expired, and the rest are compacted.
    """
    workspace = Workspace(spark)
    messages = MESSAGES.read(spark, data_dir)
    log = workspace.log()
    is_before_pause = col("logged_at") < timestamp_ntz_literal(pause_date)
    deployment = workspace.deployment(log)
    log.append(messages.where(is_before_pause))
    deployment.run_ingest(spark)

    table = deployment.readings_table(spark)
    summaries = workspace.day_table(
        "summaries", maintenance.DAILY_SUMMARY_SCHEMA, "event_day"
    )
    maintenance.deduplicate(table)
    maintenance.expire(table, summaries, cutoff_date)
    maintenance.compact(table, target_bytes)

    log.append(messages.where(~is_before_pause))
    deployment.run_ingest(spark)
    daily_metrics = maintenance.compute_daily_metrics_across_tiers(table, summaries)
    return daily_metrics.select(
        "tier", "device_id", "event_day", "readings", "avg_temperature"
    )


def evolve_schema_add_battery(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Add a `battery` column to the readings table and continue ingesting with the new schema.

    No files are rewritten. The column is null for existing rows and messages from older firmware.
    """
    workspace = Workspace(spark, store)
    table = workspace.table_holding(READINGS.read(spark, data_dir))
    table.add_column("battery", "double")
    start_ingest(
        MESSAGES.stream(spark, data_dir), table, workspace.checkpoint()
    ).awaitTermination()
    return table.read()


def read_table_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the readings, append the log and deduplicate, then aggregate each version per device.

    Each version is saved as an incremental backup of the previous one and read after the final
    change. Use this pattern to reproduce a past report or audit a job's changes.
    """
    table = Workspace(spark).table_holding(READINGS.read(spark, data_dir))
    backups = changes.Backups(table)
    initial_version = backups.save()
    table.append(parsing.parse_valid_readings(MESSAGES.read(spark, data_dir)))
    appended_version = backups.save(base=initial_version)
    maintenance.deduplicate(table)
    versions = initial_version, appended_version, backups.save(base=appended_version)

    # Aggregate shared rows once and reuse the partial totals for every version that contains them.
    version_dfs = [
        backups.read(version, with_base=False).withColumn("stored_by", lit(version))
        for version in versions
    ]
    partial_totals = (
        reduce(DataFrame.unionByName, version_dfs)
        .groupBy("stored_by", "device_id")
        .agg(
            count("*").alias("readings"),
            count(finite_or_null("temperature")).alias("temperatures"),
            F.sum(finite_or_null("temperature")).alias("temperature_sum"),
        )
    )
    containing_versions = backups.copies_holding(col("stored_by"), versions)
    avg_temperature = try_divide(F.sum("temperature_sum"), F.sum("temperatures"))
    return (
        partial_totals.withColumn("table_version", explode(containing_versions))
        .groupBy("table_version", "device_id")
        .agg(
            F.sum("readings").alias("readings"),
            avg_temperature.alias("avg_temperature"),
        )
    )


def table_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log in three batches and list each commit's time and row, file and byte counts.

    A gap between commits indicates stalled ingestion, and small files indicate a need for compaction.
    """
    workspace = Workspace(spark)
    table = workspace.day_table()
    for messages in workspace.deliver(
        MESSAGES.read(spark, data_dir), "log_offset", portions=3
    ):
        start_ingest(messages, table, workspace.checkpoint()).awaitTermination()
    return maintenance.get_append_history(table).drop("writer").orderBy("batch")


def reprocess_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the log, reprocess the quarantined messages, and return the recovered readings.

    A message is recoverable if its only error is a space-separated or Unix epoch timestamp. Each is
    moved from the quarantine table to the readings table exactly once.
    """
    workspace = Workspace(spark, store)
    table = workspace.day_table()
    quarantine_table = workspace.day_table("quarantine", REJECTED_MESSAGE, "logged_at")
    messages = MESSAGES.stream(spark, data_dir)
    start_ingest_with_quarantine(
        messages, table, quarantine_table, workspace.checkpoint()
    ).awaitTermination()
    repairs_table = workspace.day_table(
        "repairs", quarantine.LISTED_REPAIR_SCHEMA, day_of=None
    )
    quarantine.reprocess(quarantine_table, table, repairs_table)
    return repairs_table.read().select(*quarantine.REPAIR_SCHEMA)


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the readings into clean and suspect tables, and return the suspect rows.

    Ingestion doesn't validate value ranges or id format. `failed` lists the columns whose values
    a working producer would never send.
    """
    workspace = Workspace(spark)
    clean_table = workspace.day_table("clean", day_of=None)
    suspect_table = workspace.day_table(
        "suspect", quality.SUSPECT_READING_SCHEMA, day_of=None
    )
    quality.split_by_validity(
        READINGS.read(spark, data_dir), clean_table, suspect_table
    )
    return suspect_table.read()
