"""Day-partitioned Parquet tables that streams append to and maintenance jobs rewrite.

Each batch is written to a staging directory, and its files are then moved into their partitions. A
partition is rewritten by writing a new version, `day=<day>/<n + 1>`, and updating its location in
the catalog. A failed write therefore leaves existing data intact, and each day remains a single
partition regardless of how many batches it receives.

Requires cheap, atomic renames, as on HDFS. On an object store, or when multi-file writes must
become visible atomically, use a table format instead.
"""

import uuid
from collections.abc import Callable, Collection
from datetime import date
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    split,
    struct,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.clock import to_utc_timestamp_ntz
from sensorlake.schema import READING, Schema, conform_to_schema, to_ddl, quoted
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.files import Folder
from sensorlake.sources.tables import Namespace, UnsafeWriteError, to_sql_literal

Day = date | str | None
"""A date, an ISO string (bad clocks report years outside Python's range), or `None` for null."""

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ADDED_COLUMN_PATH = "_columns/{}/definition"
_DAYS_PER_STATEMENT = 200


class DayTable:
    """A catalog table partitioned by `day`: the date of the `day_of` column, or null if unset.

    Concurrent appends are safe. Only rewrite partitions that no other job is writing to.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace,
        table_name: str,
        schema: Schema = READING,
        day_of: str | None = "event_ts",
    ):
        self.spark = spark
        self.name = namespace.qualified(table_name)
        self.location = namespace.location_of(table_name)
        self.schema = dict(schema)
        self.day_of = day_of
        self._namespace = namespace
        self._files = Folder(spark, self.location)
        self._in_catalog: dict[Day, str] = {}
        self._own_batches: dict[str, BatchId] = {}

    def create(self) -> Self:
        """Create the table if missing, recovering partitions and added columns from storage."""
        self._namespace.create(self.spark)
        self._files.create()
        for index in range(self._files.count("_columns")):
            name, data_type = self._files.read_text(
                _ADDED_COLUMN_PATH.format(index)
            ).split("\n")
            self.schema[name] = data_type
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.schema)}) USING parquet"
            f" PARTITIONED BY (day DATE) LOCATION {to_sql_literal(self._files.uri)}"
        )
        self._tell_catalog(self.days())
        return self

    def read(self) -> DataFrame:
        """Read the table through the catalog, without the `day` column."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name).drop("day")

    def scan(
        self, days: Collection[Day] | None = None, schema: Schema | None = None
    ) -> DataFrame:
        """Read a snapshot of the given days (default: all), with `day` and Spark's `_metadata`.

        Files in other partitions are not opened, and later writes don't affect the result. If
        given, `schema` overrides this instance's schema.
        """
        partition_dirs = set(map(self.folder_of, self.days() if days is None else days))
        paths = map(self._files.child, filter(self._files.exists, partition_dirs))
        reader = self.spark.read.schema(to_ddl(schema or self.schema))
        return reader.parquet(*paths, recursiveFileLookup=True).select("*", self._day())

    def days(self) -> list[str | None]:
        """List all partition days in storage, including those that are now empty."""
        return self._days_within("")

    def days_in(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition days in `df`."""
        days_df = df.select(self._day()).distinct()
        return [day for (day,) in days_df.select(col("day").cast("string")).collect()]

    def lies_in(self, days: Collection[Day]) -> Column:
        """Return a predicate that matches rows belonging to the given days."""
        partition_value = coalesce(
            self._day().cast("string"), lit(_NULL_PARTITION_VALUE)
        )
        return partition_value.isin([str(day or _NULL_PARTITION_VALUE) for day in days])

    def folder_of(self, day: Day) -> str:
        """Return a day's directory relative to the table location. It changes on every rewrite."""
        return f"{_format_partition_name(day)}/{self._rewrites_of(day)}"

    def retired_folders(self) -> list[str]:
        """List superseded directories, for a retention policy to delete once no query uses them."""
        old_versions = (
            (day, n) for day in self.days() for n in range(self._rewrites_of(day))
        )
        old_dirs = sorted(
            f"{_format_partition_name(day)}/{n}" for day, n in old_versions
        )
        return [
            self._files.child(folder)
            for folder in old_dirs
            if self._files.exists(folder)
        ]

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows. Replaying a writer's last batch adds only the files still missing."""
        batch_id = batch_id or BatchId(uuid.uuid4().hex, 0)
        if not self.has_written(batch_id):
            self._files.create("_batches")
            self._files.move(self._draft(df), _batch_staging_path(batch_id))
            if previous_batch_id := self._own_batches.get(batch_id.writer):
                Folder(
                    self.spark,
                    self._files.child(_batch_staging_path(previous_batch_id)),
                ).remove()
            self._own_batches[batch_id.writer] = batch_id
        self.publish(batch_id)

    def has_written(self, batch_id: BatchId) -> bool:
        """Return whether a writer's last batch is fully staged and needs no recomputation."""
        return self._files.exists(_batch_staging_path(batch_id))

    def publish(self, batch_id: BatchId) -> None:
        """Complete an append by moving a fully staged batch's files into their partitions."""
        days = self._days_within(_batch_staging_path(batch_id))
        for day in days:
            source = f"{_batch_staging_path(batch_id)}/{_format_partition_name(day)}"
            target = self.folder_of(day)
            self._files.create(target)
            for name in self._files.names(source):
                self._files.move(
                    f"{source}/{name}",
                    f"{target}/{_format_batch_label(batch_id)}_{name}",
                )
        self._tell_catalog(days)

    def append_stream(self, df: DataFrame, checkpoint: Checkpoint) -> StreamingQuery:
        """Start a streaming append with exactly-once semantics."""
        return checkpoint.for_each_batch(
            conform_to_schema(df, self.schema), self.append
        )

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[Day] | None = None,
    ) -> None:
        """Overwrite the given days (default: all) with `transform` applied to their `scan`.

        All new files are staged before any partition is swapped.
        """
        days = self.days() if days is None else [day and str(day) for day in days]
        scanned_file_counts = {
            folder: self._files.count(folder) for folder in map(self.folder_of, days)
        }
        staging_dir = self._draft(transform(self.scan(days)))
        days = {*days, *self._days_within(staging_dir)}
        for folder in map(self.folder_of, days):
            if self._files.count(folder) != scanned_file_counts.get(folder, 0):
                raise UnsafeWriteError(
                    f"{folder} of {self.name} has rows that the rewrite missed"
                )
        for day in days:
            partition = _format_partition_name(day)
            self._files.create(f"{staging_dir}/{partition}")
            self._files.create(partition)
            self._files.move(
                f"{staging_dir}/{partition}",
                f"{partition}/{self._rewrites_of(day) + 1}",
            )
        self._tell_catalog(days)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        self.rewrite(lambda _: df)

    def add_column(self, name: str, data_type: str) -> None:
        """Add a nullable column if missing, without rewriting files. Existing rows read null."""
        if name in self.schema:
            return
        if name not in self.read().columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({quoted(name)} {data_type})"
            )
        index = self._files.count("_columns")
        self._files.write_once(_ADDED_COLUMN_PATH.format(index), f"{name}\n{data_type}")
        self.schema[name] = data_type

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by day before a write to avoid small files. Spark splits skewed partitions."""
        return (
            df.withColumn("day", self._day()).hint("rebalance", "day")
            if self.day_of
            else df
        )

    def _day(self) -> Column:
        timestamp = col(self.day_of) if self.day_of else lit(None)
        return timestamp.cast("date").alias("day")

    def _rewrites_of(self, day: Day) -> int:
        return max(
            map(
                int, filter(str.isdigit, self._files.names(_format_partition_name(day)))
            ),
            default=0,
        )

    def _draft(self, df: DataFrame) -> str:
        staging_dir = f"_drafts/{uuid.uuid4().hex}"
        output_df = conform_to_schema(df, self.schema).select("*", self._day())
        output_df.write.partitionBy("day").parquet(self._files.child(staging_dir))
        return staging_dir

    def _days_within(self, folder: str) -> list[str | None]:
        return [
            _parse_partition_name(name)
            for name in self._files.names(folder)
            if name.startswith("day=")
        ]

    def _tell_catalog(self, days: Collection[str | None]) -> None:
        """Sync these days' partition locations to the catalog and drop empty partitions."""
        add_clauses = []
        set_location_clauses = []
        drop_clauses = []
        folders_by_day = {day: self.folder_of(day) for day in days}
        for day, folder in folders_by_day.items() - self._in_catalog.items():
            partition = f"PARTITION (day = {to_sql_literal(day) if day else 'NULL'})"
            location = f"LOCATION {to_sql_literal(self._files.child(folder))}"
            if not self._files.count(folder):
                drop_clauses.append(partition)
                del folders_by_day[day]
                continue
            add_clauses.append(f"{partition} {location}")
            if self._rewrites_of(day):
                set_location_clauses.append(f"{partition} SET {location}")
        changes = [
            f"ADD IF NOT EXISTS {' '.join(chunk)}"
            for chunk in _chunk_clauses(add_clauses)
        ]
        changes += [
            f"DROP IF EXISTS {', '.join(chunk)}"
            for chunk in _chunk_clauses(drop_clauses)
        ]
        for change in changes + set_location_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} {change}")
        self._in_catalog |= folders_by_day
        self.spark.catalog.refreshTable(self.name)


def aggregate_file_stats(
    scan_df: DataFrame, group_by: Column | str = "day"
) -> DataFrame:
    """Compute `rows`, `files`, `bytes`, `largest` and `written_at` for each group of a `scan`."""
    is_first_row = col("_metadata.row_index") == 0
    file_size = col("_metadata.file_size")
    return scan_df.groupBy(group_by).agg(
        count("*").alias("rows"),
        count_if(is_first_row).alias("files"),
        F.sum(when(is_first_row, file_size)).alias("bytes"),
        F.max(file_size).alias("largest"),
        to_utc_timestamp_ntz(F.max("_metadata.file_modification_time")).alias(
            "written_at"
        ),
    )


def list_input_files(scan_df: DataFrame) -> set[str]:
    """List a `scan`'s input files relative to the table location, without opening them.

    Files are immutable and names are never reused, so the same name implies the same rows.
    """
    return {"/".join(uri.split("/")[-3:]) for uri in scan_df.inputFiles()}


def get_partition_days(files: Collection[str]) -> set[str | None]:
    """Return the partition days of paths from `list_input_files`."""
    return {_parse_partition_name(file.split("/")[0]) for file in files}


def source_file() -> Column:
    """Return a `scan` row's file in `list_input_files` format. Filtering on it prunes files."""
    return substring_index("_metadata.file_path", "/", -3)


def source_folder() -> Column:
    """Return a `scan` row's partition directory in `folder_of` format."""
    return substring_index(substring_index("_metadata.file_path", "/", -3), "/", 2)


def source_batch() -> Column:
    """Return the `writer` and `batch` that appended a `scan` row. Both are null after a rewrite."""
    name_parts = split("_metadata.file_name", "_(?=[0-9]+_part-|part-)")
    writer, batch_number = (
        try_element_at(name_parts, lit(index)) for index in (-3, -2)
    )
    return struct(writer.alias("writer"), batch_number.cast("bigint").alias("batch"))


def _batch_staging_path(batch_id: BatchId) -> str:
    return f"_batches/{_format_batch_label(batch_id)}"


def _format_batch_label(batch_id: BatchId) -> str:
    return f"{batch_id.writer}_{batch_id.number}"


def _format_partition_name(day: Day) -> str:
    return f"day={day or _NULL_PARTITION_VALUE}"


def _parse_partition_name(name: str) -> str | None:
    return None if name == _format_partition_name(None) else name.removeprefix("day=")


def _chunk_clauses(clauses: list[str]) -> list[list[str]]:
    starts = range(0, len(clauses), _DAYS_PER_STATEMENT)
    return [clauses[start : start + _DAYS_PER_STATEMENT] for start in starts]
