"""Maintenance jobs for a readings table, applied per day partition.

Each job is idempotent and rewrites only the partitions that need it. After a failure, every
partition remains readable in either its old or its new state.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from sensorlake.functions.clock import event_day, timestamp_ntz_literal
from sensorlake.functions.measures import finite_or_null, weighted_mean
from sensorlake.operators.changes import changes_between
from sensorlake.operators.joins import null_safe_join
from sensorlake.schema import READING_KEY, READING, quoted
from sensorlake.sources.day_table import (
    Day,
    DayTable,
    source_batch,
    aggregate_file_stats,
    source_folder,
)
from sensorlake.sources.scratch import cached

TARGET_FILE_BYTES = 256 * 1024**2
DAILY_SUMMARY_SCHEMA = {
    "device_id": "string",
    "event_day": "date",
    "readings": "bigint",
    "temperatures": "bigint",
    "avg_temperature": "double",
    "source": "string",
}

# File sizes vary around the target, so only split files that exceed it by this factor.
_OVERSIZE_FACTOR = 1.5


def deduplicate(table: DayTable, days: Collection[Day] | None = None) -> None:
    """Remove exact duplicate rows from the given days, or from the whole table.

    Row hashes identify the partitions that contain duplicates; the others are not rewritten.
    """
    row_hash = xxhash64(*map(quoted, table.schema))
    duplicates = table.scan(days).groupBy("day", row_hash).count().where("count > 1")
    days_with_duplicates = duplicates.select(col("day").cast("string")).distinct()
    if days := [day for (day,) in days_with_duplicates.collect()]:
        table.rewrite(lambda df: table.clustered(df.distinct()), days)


def apply_corrections(table: DayTable, corrections: DataFrame) -> DataFrame:
    """Apply a feed of upserts and deletes to the affected partitions and return the changes.

    The latest correction for a reading takes precedence. It removes every stored row with that
    key, and an upsert then inserts one row, with null in any column missing from the feed.
    """

    def merge_corrections(df: DataFrame) -> DataFrame:
        unchanged_df = null_safe_join(df, latest_corrections, READING_KEY, "left_anti")
        upserts = latest_corrections.where("change_type = 'upsert'").select(*READING)
        return table.clustered(
            unchanged_df.unionByName(upserts, allowMissingColumns=True)
        )

    with cached(_get_latest_corrections(corrections)) as latest_corrections:
        days = table.days_in(latest_corrections)
        before_df = table.scan(days)
        if days:
            table.rewrite(merge_corrections, days)
    return changes_between(before_df.drop("day"), table.scan(days).drop("day"))


def compact(
    table: DayTable,
    target_bytes: int = TARGET_FILE_BYTES,
    days: Collection[Day] | None = None,
) -> None:
    """Rewrite partitions with too many or oversized files into files of about `target_bytes`.

    A large partition is distributed evenly across its new files, with one task per file.
    """
    is_oversized = (col("largest") > _OVERSIZE_FACTOR * target_bytes) & (
        col("rows") > col("files")
    )
    plan = (
        aggregate_file_stats(table.scan(days))
        .withColumn("tasks", least(ceil(col("bytes") / target_bytes), "rows"))
        .where((col("tasks") < col("files")) | is_oversized)
        .select(col("day").cast("string").alias("day_text"), "day", "tasks")
        .toArrow()
    )
    if not plan:
        return
    end_offsets = plan["tasks"].to_numpy().cumsum()
    plan_df = table.spark.createDataFrame(plan.append_column("end", [end_offsets]))
    columns = [quoted(name) for name in table.schema]

    def repartition_by_plan(df: DataFrame) -> DataFrame:
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
            "place"
        )
        joined_df = null_safe_join(df.select("*", position_hash), plan_df, ["day"])
        task_id = (col("end") - 1 - pmod("place", "tasks")).cast("int").alias("task")
        return joined_df.select(*columns, task_id).repartitionById(
            int(end_offsets[-1]), "task"
        )

    table.rewrite(repartition_by_plan, plan["day_text"].to_pylist())


def build_layout_report(table: DayTable, earlier_scan: DataFrame) -> DataFrame:
    """Report rows, devices and time range per day, with file counts in `earlier_scan` and now."""
    device_stats = (
        table.scan()
        .groupBy("day", "device_id")
        .agg(
            count("*").alias("readings"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
            count_if(col("_metadata.row_index") == 0).alias("files"),
        )
    )
    current_stats = device_stats.groupBy("day").agg(
        F.sum("readings").alias("readings"),
        count("device_id").alias("devices"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("files").alias("files_after"),
    )
    return null_safe_join(
        current_stats, aggregate_file_stats(earlier_scan), ["day"], "left"
    ).select(
        col("day").alias("event_day"),
        "readings",
        "devices",
        "first_ts",
        "last_ts",
        zeroifnull("files").alias("files_before"),
        "files_after",
    )


def get_append_history(table: DayTable) -> DataFrame:
    """Return each batch's write time (UTC) and row, file and byte counts, from file metadata.

    Data that has since been rewritten is reported as one row with a null `writer` and `batch`.
    """
    batch_stats = aggregate_file_stats(table.scan(), source_batch().alias("origin"))
    return batch_stats.select("origin.*", "written_at", "rows", "files", "bytes")


def expire(table: DayTable, summaries: DayTable, before: date) -> None:
    """Replace readings dated earlier than `before` with daily rollups in `summaries`.

    Summaries are written first and record their input folder as `source`. A retry rebuilds them,
    so a failure causes no data loss or double counting. The expired partitions are then dropped
    from the catalog, and their files appear in the table's `retired_folders`.
    """

    def summarize_and_truncate(expired_df: DataFrame) -> DataFrame:
        new_df = _summarize_days(expired_df, source_folder().alias("source"))
        summaries.rewrite(
            lambda df: summaries.clustered(
                df.where(is_finalized).drop("day").unionByName(new_df)
            ),
            days,
        )
        return expired_df.limit(0)

    if days := table.days_in(
        table.scan().where(col("event_ts") < timestamp_ntz_literal(before))
    ):
        is_finalized = _is_source_deleted(table)
        table.rewrite(summarize_and_truncate, days)


def compute_daily_metrics_across_tiers(
    table: DayTable, summaries: DayTable
) -> DataFrame:
    """Return reading count and mean temperature per device, day and tier (`summary` or `raw`)."""
    summary_df = (
        summaries.read()
        .where(_is_source_deleted(table))
        .groupBy("device_id", "event_day")
        .agg(
            F.sum("readings").alias("readings"),
            weighted_mean("avg_temperature", "temperatures"),
        )
    )

    def with_tier(df: DataFrame, name: str) -> DataFrame:
        label = lit(name).alias("tier")
        return df.select("device_id", "event_day", label, "readings", "avg_temperature")

    return with_tier(summary_df, "summary").union(
        with_tier(_summarize_days(table.read()), "raw")
    )


def _is_source_deleted(table: DayTable) -> Column:
    """Match summaries whose source folder is no longer in the table, to avoid double counting."""
    return ~col("source").isin([table.folder_of(day) for day in table.days()])


def _get_latest_corrections(corrections: DataFrame) -> DataFrame:
    latest = F.max(
        struct("issued_at", "correction_id", "change_type", "temperature", "humidity")
    )
    return (
        corrections.dropna(subset=list(READING_KEY))
        .where("change_type IN ('upsert', 'delete')")
        .groupBy(*READING_KEY)
        .agg(latest.alias("last"))
        .select(*READING_KEY, "last.change_type", "last.temperature", "last.humidity")
    )


def _summarize_days(readings: DataFrame, *extra_keys: Column) -> DataFrame:
    return readings.groupBy("device_id", event_day(), *extra_keys).agg(
        count("*").alias("readings"),
        count(finite_or_null("temperature")).alias("temperatures"),
        avg(finite_or_null("temperature")).alias("avg_temperature"),
    )
