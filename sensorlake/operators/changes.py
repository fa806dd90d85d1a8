"""Diff two snapshots of a table, and manage versioned backups that can be read or restored."""

from collections import defaultdict
from collections.abc import Collection
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, lit, when

from sensorlake.schema import quoted
from sensorlake.sources.day_table import (
    Day,
    DayTable,
    get_partition_days,
    list_input_files,
    source_file,
)
from sensorlake.sources.files import Folder

_COPIED_FILES_PATH = "{}/_copied/files"
_APPENDED_ROWS_PATH = "{}/appended"
_BASE_VERSION_PATH = "{}/_base/version"


def changes_between(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return each distinct inserted or deleted row, with its `change` type and number of `copies`.

    The change type is `insert` or `delete`, so an update produces one of each.
    """
    columns = [quoted(name) for name in later.columns]
    count_delta = col("gained")
    return (
        later.withColumn("gained", lit(1))
        .unionByName(earlier.withColumn("gained", lit(-1)), allowMissingColumns=True)
        .groupBy(*columns)
        .agg(F.sum(count_delta).alias("gained"))
        .where(count_delta != 0)
        .select(
            when(count_delta > 0, "insert").otherwise("delete").alias("change"),
            *columns,
            F.abs(count_delta).alias("copies"),
        )
    )


class Backups:
    """Versioned backups of a table, numbered from 1 and stored in a sibling directory.

    Take one before a risky change or to keep a report reproducible. Table formats track versions
    without copying data, so with those use their own `VERSION AS OF` and rollback procedure instead.
    """

    def __init__(self, table: DayTable):
        self._table = table
        self._folder = Folder(table.spark, f"{table.location}_backups")

    def save(self, base: int | None = None) -> int:
        """Back up the current state of the table and return the new version number.

        Takes a full backup unless `base` names an earlier one and the table has only been appended
        to since. In that case the backup is incremental, and reading it requires the base.
        """
        version = (
            max(map(int, filter(str.isdigit, self._folder.names())), default=0) + 1
        )
        # A scan pins its file list, and the catalog schema includes columns added by other jobs.
        scan = self._table.scan(schema=dict(self._table.read().dtypes))
        files = list_input_files(scan)
        base_files = self._files_copied_by(base) if base else None
        if base_files and base_files <= files and self._is_complete(base):
            appended = scan.where(source_file().isin(files - base_files))
            appended.drop("day").write.parquet(
                self._folder.child(_APPENDED_ROWS_PATH.format(version))
            )
            self._folder.write_once(_BASE_VERSION_PATH.format(version), str(base))
        else:
            scan.drop("day").write.parquet(self._folder.child(str(version)))
        self._folder.write_once(
            _COPIED_FILES_PATH.format(version), "\n".join(sorted(files))
        )
        return version

    def read(self, version: int, with_base: bool = True) -> DataFrame:
        """Read a backup. Columns added to the table since the backup are null.

        Jobs that already read the base can skip it with `with_base=False`; see `copies_holding`.
        """
        if not self._is_complete(version):
            raise ValueError(f"{self._table.name} has no complete backup {version}")
        backup_chain = self._parts_of(version)
        folders = backup_chain.values() if with_base else [backup_chain[version]]
        reader = self._table.spark.read.schema(self._table.read().schema)
        return reader.parquet(*map(self._folder.child, folders))

    def copies_holding(
        self, source_version: Column, versions: Collection[int]
    ) -> Column:
        """Return the `versions` that include `source_version`'s rows: itself and any based on it."""
        containing_versions = defaultdict(list)
        for version in versions:
            for chain_version in self._parts_of(version):
                containing_versions[chain_version].append(version)
        return create_map(*map(lit, chain.from_iterable(containing_versions.items())))[
            source_version
        ]

    def restore(self, version: int) -> DataFrame:
        """Restore a backup, rewriting only the day partitions that differ from it.

        Returns each device's `rows_before` and `rows_after`, as read from the table.
        """
        table, backup = self._table, self.read(version)
        before = table.scan().drop("day")
        appended_days, rewritten_days = self._days_written_since(version, before)
        # A rewrite such as compaction may leave the rows unchanged, so diff these partitions.
        backup_rows = backup.where(table.lies_in(rewritten_days))
        current_rows = table.scan(rewritten_days).drop("day")
        if changed_days := appended_days.union(
            table.days_in(changes_between(backup_rows, current_rows))
        ):
            table.rewrite(
                lambda _: table.clustered(backup.where(table.lies_in(changed_days))),
                changed_days,
            )
        after = table.scan().selectExpr("device_id", "false AS before")
        combined = before.selectExpr("device_id", "true AS before").union(after)
        return combined.groupBy("device_id").agg(
            count_if("before").alias("rows_before"),
            count_if(~col("before")).alias("rows_after"),
        )

    def _parts_of(self, version: int) -> dict[int, str]:
        """Map each version in a backup's chain, back to the full backup, to its data folder."""
        backup_chain = {}
        while self._folder.exists(_BASE_VERSION_PATH.format(version)):
            backup_chain[version] = _APPENDED_ROWS_PATH.format(version)
            version = int(self._folder.read_text(_BASE_VERSION_PATH.format(version)))
        return backup_chain | {version: str(version)}

    def _is_complete(self, version: int) -> bool:
        folders = self._parts_of(version).values()
        return all(self._folder.exists(f"{folder}/_SUCCESS") for folder in folders)

    def _days_written_since(
        self, version: int, scan: DataFrame
    ) -> tuple[set[Day], set[Day]]:
        """Return the days only appended to since a backup, and those that may have been rewritten."""
        backup_files = self._files_copied_by(version)
        current_files = list_input_files(scan)
        if backup_files is None:
            return set(), get_partition_days(current_files).union(
                self._table.days_in(self.read(version))
            )
        rewritten_days = get_partition_days(backup_files - current_files)
        return (
            get_partition_days(current_files - backup_files) - rewritten_days,
            rewritten_days,
        )

    def _files_copied_by(self, version: int) -> set[str] | None:
        """Return the table's files at the time of a backup, or `None` if it has no manifest."""
        manifest = _COPIED_FILES_PATH.format(version)
        return (
            set(self._folder.read_text(manifest).splitlines())
            if self._folder.exists(manifest)
            else None
        )
