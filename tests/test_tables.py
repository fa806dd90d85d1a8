"""Tests for table consistency under failures, restarts and concurrent writes."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from os.path import relpath
from pathlib import Path
from shutil import copyfile
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from sensorlake.operators import maintenance
from sensorlake.operators.changes import Backups
from sensorlake.sources.checkpoints import BatchId
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.files import Folder
from sensorlake.sources.tables import CatalogTable, Namespace, UnsafeWriteError
from tests.builders import at, make_df
from tests.compare import assert_same_rows

SUNDAY, MONDAY, UNDATED = (("a", ts, 20.0, 50.0, 1) for ts in (at(), at(days=1), None))


def make_stream(workspace, rows):
    return next(workspace.deliver(make_df(workspace.spark, rows), "record_id"))


def test_namespace_lists_only_its_own_persistent_tables(spark, workspace):
    workspace.table("Readings")
    spark.range(1).createOrReplaceTempView("temporary")
    assert_same_rows(workspace.namespace.tables(spark), [("readings",)])


def test_ddl_quotes_identifiers_and_location(spark):
    table = CatalogTable(
        spark, Namespace("n`s", "s3a://b/it's", "lake"), "t", provider="iceberg"
    )
    assert table.definition() == (
        "CREATE TABLE IF NOT EXISTS `lake`.`n``s`.`t` (`device_id` string,"
        " `event_ts` timestamp_ntz, `temperature` double, `humidity` double, `record_id` bigint)"
        " USING iceberg LOCATION 's3a://b/it\\'s/t' TBLPROPERTIES ('format-version' = '2')"
    )


@pytest.mark.parametrize("kind", [CatalogTable, DayTable])
def test_supports_relative_location_with_spaces_and_quotes(
    spark, workspace, tmp_path, kind
):
    namespace = replace(workspace.namespace, location=relpath(tmp_path / "it's here"))
    table = kind(spark, namespace, "readings").create()
    table.append_stream(
        make_stream(workspace, [SUNDAY]), workspace.checkpoint()
    ).awaitTermination()
    assert_same_rows(table.read(), [SUNDAY])


def test_streaming_table_ignores_uncommitted_files(workspace):
    table = workspace.table()
    table.append_stream(
        make_stream(workspace, [SUNDAY]), workspace.checkpoint()
    ).awaitTermination()
    for file in list(Path(table.location).glob("*.parquet")):
        copyfile(file, file.with_name(f"uncommitted-{file.name}"))
    assert_same_rows(table.read(), [SUNDAY])


def test_rejects_writes_that_would_hide_rows(spark, workspace):
    stream_df = make_stream(workspace, [SUNDAY])
    streaming_table = workspace.table("streamed")
    batch_table = workspace.table("loaded")
    streaming_table.append_stream(
        stream_df, workspace.checkpoint("first")
    ).awaitTermination()
    batch_table.append(make_df(spark, [MONDAY]))
    with pytest.raises(UnsafeWriteError):
        streaming_table.append_stream(stream_df, workspace.checkpoint("second"))
    with pytest.raises(UnsafeWriteError):
        streaming_table.append(make_df(spark, [MONDAY]))
    with pytest.raises(UnsafeWriteError):
        batch_table.append_stream(stream_df, workspace.checkpoint("third"))


def test_append_is_idempotent_per_batch_id(spark, workspace):
    for writer, batch_number in (
        ("x", 0),
        ("x", 0),
        ("y", 0),
        ("x", 1),
        ("x", 1),
        ("y", 0),
    ):
        workspace.day_table().append(
            make_df(spark, [SUNDAY]), BatchId(writer, batch_number)
        )
    assert workspace.day_table().read().count() == 3


def test_many_batches_for_same_day_create_one_partition(spark, workspace):
    table = workspace.day_table()
    df = make_df(spark, [SUNDAY])
    for batch_number in range(200):
        table.append(df, BatchId("x", batch_number))
    assert table.read().count() == 200
    assert_same_rows(spark.sql(f"SHOW PARTITIONS {table.name}"), [("day=2025-03-09",)])
    assert len(list(Path(table.location).glob("_*/*"))) == 1


def test_failed_overwrite_preserves_existing_data(spark, workspace):
    table = workspace.table_holding(make_df(spark, [SUNDAY, MONDAY]))
    failing_df = table.read().withColumn(
        "record_id", raise_error("lost").cast("bigint")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert_same_rows(spark.table(table.name).drop("day"), [SUNDAY, MONDAY])


def test_backup_is_immutable_and_restorable(spark, workspace):
    table = workspace.day_table()
    backups = Backups(table)
    snapshots = [[], [SUNDAY, MONDAY, UNDATED], [MONDAY, MONDAY], [UNDATED]]
    for version, rows in enumerate(snapshots, 1):
        table.overwrite(make_df(spark, rows))
        assert backups.save() == version
    for version, rows in enumerate(snapshots, 1):
        assert_same_rows(backups.read(version), rows)
        backups.restore(version)
        assert_same_rows(spark.table(table.name).drop("day"), rows)
    with pytest.raises(ValueError, match="no complete backup 8"):
        backups.read(8)


def test_incremental_backup_returns_all_rows_and_is_restorable(
    spark, workspace, tmp_path
):
    namespace = replace(workspace.namespace, location=str(tmp_path / "it's here"))
    table = DayTable(spark, namespace, "readings").create()
    backups = Backups(table)
    snapshots = {Backups(table).save(): []}
    for base_version, rows in enumerate(
        [[SUNDAY, UNDATED], [SUNDAY, MONDAY], [], [UNDATED]], 1
    ):
        table.append(make_df(spark, rows), BatchId("caf\xe9 50%", base_version))
        snapshots[backups.save(base=base_version)] = snapshots[base_version] + rows
    table.overwrite(make_df(spark, [MONDAY]))
    snapshots[backups.save(base=5)] = [MONDAY]

    for version, rows in snapshots.items():
        assert_same_rows(backups.read(version), rows)
        backups.restore(version)
        assert_same_rows(table.read(), rows)


def test_only_incremental_backup_depends_on_earlier_backup(spark, workspace):
    table = workspace.table_holding(make_df(spark, [SUNDAY]))
    backups = Backups(table)
    base_version = backups.save()
    table.append(make_df(spark, [MONDAY]))
    incremental_version = backups.save(base=base_version)
    full_version = backups.save()
    Path(f"{table.location}_backups/{base_version}/_SUCCESS").unlink()
    with pytest.raises(ValueError, match="no complete backup 2"):
        backups.read(incremental_version)
    for version in (full_version, backups.save(base=incremental_version)):
        assert_same_rows(backups.read(version), [SUNDAY, MONDAY])


def test_rejects_backup_that_failed_before_recording_its_base(
    spark, workspace, monkeypatch
):
    table = workspace.table_holding(make_df(spark, [SUNDAY]))
    base_version = Backups(table).save()
    table.append(make_df(spark, [MONDAY]))
    monkeypatch.setattr(Folder, "write_once", Mock(side_effect=ConnectionError))
    with pytest.raises(ConnectionError):
        Backups(table).save(base=base_version)
    with pytest.raises(ValueError, match="no complete backup 2"):
        Backups(table).read(2)


@pytest.mark.parametrize(
    "write, stored", [("append", [SUNDAY] * 3), ("overwrite", [SUNDAY])]
)
def test_rewrite_fails_on_write_conflict_without_data_loss(
    spark, workspace, write, stored
):
    table = workspace.table_holding(make_df(spark, [SUNDAY, SUNDAY]))

    def inject_concurrent_write(df):
        getattr(workspace.day_table(), write)(make_df(spark, [SUNDAY]))
        return df.limit(0)

    with pytest.raises(UnsafeWriteError):
        table.rewrite(inject_concurrent_write)
    assert_same_rows(table.read(), stored)


def test_concurrent_appends_are_all_committed(spark, workspace):
    writers = [workspace.day_table() for _ in range(6)]
    with ThreadPoolExecutor(len(writers)) as pool:
        list(pool.map(lambda table: table.append(make_df(spark, [SUNDAY])), writers))
    assert spark.table(writers[0].name).count() == len(writers)


def test_concurrent_write_once_calls_return_same_value(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with ThreadPoolExecutor(8) as pool:
        for record in range(10):
            results = pool.map(folder.write_once, [f"{record}/record"] * 8, "abcdefgh")
            assert len(set(results)) == 1


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_retry_completes_append_interrupted_during_file_moves(
    spark, workspace, monkeypatch, moves
):
    table = workspace.day_table()
    original_move = Folder.move
    allowed_moves = iter(range(moves))
    append_args = make_df(spark, [SUNDAY, MONDAY]), BatchId("x", 0)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        table.append(*append_args)
    assert table.read().isEmpty()
    workspace.day_table().append(*append_args)
    assert_same_rows(table.read(), [SUNDAY, MONDAY])


def test_reopening_table_completes_pending_catalog_update(
    spark, workspace, monkeypatch
):
    table = workspace.table_holding(make_df(spark, [SUNDAY, UNDATED]))
    monkeypatch.setattr(table, "_tell_catalog", lambda _: None)
    table.overwrite(make_df(spark, [MONDAY, UNDATED, UNDATED]))
    assert_same_rows(table.read(), [SUNDAY, UNDATED])
    workspace.day_table()
    assert_same_rows(table.read(), [MONDAY, UNDATED, UNDATED])


def test_empty_catalog_recovers_table_state_from_storage(spark, workspace):
    table = workspace.table_holding(make_df(spark, [SUNDAY, UNDATED]))
    table.add_column("battery", "double")
    battery_df = make_df(spark, [MONDAY]).withColumn("battery", lit(9.0))
    table.append(battery_df, BatchId("x", 4))
    table.rewrite(lambda df: df.limit(0), [date(2025, 3, 9)])

    new_namespace = replace(
        workspace.namespace, name=f"{workspace.namespace.name}_again"
    )
    recovered = DayTable(spark, new_namespace, "readings").create()
    recovered.append(battery_df, BatchId("x", 4))
    assert_same_rows(
        spark.table(recovered.name).drop("day"), [(*UNDATED, None), (*MONDAY, 9.0)]
    )


def test_add_column_does_not_rewrite_data_files(spark, workspace):
    table = workspace.table_holding(make_df(spark, [SUNDAY]))
    files = set(Path(table.location).rglob("*.parquet"))
    table.add_column("battery", "double")
    table.add_column("battery", "double")
    assert set(Path(table.location).rglob("*.parquet")) == files
    assert_same_rows(table.read(), [(*SUNDAY, None)])


@pytest.mark.parametrize(
    "column", [("Day", "double"), ("Humidity", "double"), ("a", "dubble")]
)
def test_rejects_invalid_column_before_commit(spark, workspace, column):
    table = workspace.table_holding(make_df(spark, [SUNDAY]))
    with pytest.raises((ValueError, AnalysisException)):
        table.add_column(*column)
    assert_same_rows(workspace.day_table().read(), [SUNDAY])


def test_append_history_reports_file_stats_per_batch(spark, workspace):
    table = workspace.day_table()
    assert maintenance.get_append_history(table).isEmpty()
    table.append(
        make_df(spark, [SUNDAY, SUNDAY, MONDAY]).coalesce(1), BatchId("a_1", 7)
    )
    stored_bytes = sum(
        file.stat().st_size for file in Path(table.location).rglob("*.parquet")
    )
    table.rewrite(lambda _: make_df(spark, [UNDATED]), [None])
    first, second = (
        maintenance.get_append_history(table).orderBy("written_at").collect()
    )
    assert (*first[:2], *first[3:]) == ("a_1", 7, 3, 2, stored_bytes)
    assert (second.writer, second.batch, second.rows) == (None, None, 1)
