"""Maintenance jobs rewrite only affected partitions, are idempotent, and recover from failures."""

import math
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from sensorlake.operators import changes, maintenance, parsing, quarantine
from sensorlake.operators.changes import Backups
from sensorlake.plans import ingest, upkeep
from sensorlake.plans.workspace import Workspace
from sensorlake.schema import CORRECTION, REJECTED_MESSAGE
from sensorlake.sources.datasets import MESSAGES, READINGS
from sensorlake.sources.day_table import aggregate_file_stats
from sensorlake.sources.files import Folder
from tests.builders import (
    START,
    at,
    make_df,
    make_log_df,
    payload,
    encode_reading,
    write_datasets,
)
from tests.compare import assert_matches_sql, assert_same_rows

OLD_READING = ("a", at(), 20.0, 50.0, 1)
NEW_READING = ("a", at(days=1), 30.0, 50.0, 2)
UNDATED_READING = (None, None, math.nan, None, None)
CUT_OFF = date(2025, 3, 10)


def fail_once(monkeypatch, table, method_name="_draft"):
    """Make the next call to the given write method fail before it modifies the table."""

    def raise_connection_error(*_, **__):
        monkeypatch.undo()
        raise ConnectionError

    monkeypatch.setattr(table, method_name, raise_connection_error)
    return pytest.raises(ConnectionError)


def rewritten_days(table):
    return {
        Path(folder).parent.name.removeprefix("day=")
        for folder in table.retired_folders()
    }


def test_ingested_table_supports_deduplication_compaction_and_expiry(spark, tmp_path):
    readings = [("a", at(days=day), 20.0 + day) for day in (0, 1, 1, 2)]
    messages = [
        (n, START, encode_reading(*reading)) for n, reading in enumerate(readings)
    ]
    data_dir = write_datasets(tmp_path, {MESSAGES.name: messages})
    store = str(tmp_path / "store")
    ingest.ingest_readings(spark, data_dir, store)
    workspace = Workspace(spark, store)
    table = workspace.day_table()
    summaries = workspace.day_table(
        "summaries", maintenance.DAILY_SUMMARY_SCHEMA, "event_day"
    )

    maintenance.deduplicate(table)
    maintenance.compact(table)
    assert rewritten_days(table) == {"2025-03-10"}
    maintenance.expire(table, summaries, CUT_OFF)
    assert_same_rows(workspace.namespace.tables(spark), [("readings",), ("summaries",)])
    partitions_df = spark.sql(f"SHOW PARTITIONS {table.name}")
    assert_same_rows(partitions_df, [("day=2025-03-10",), ("day=2025-03-11",)])
    resumed_df = ingest.ingest_readings(spark, data_dir, store)
    assert_same_rows(resumed_df.select("temperature"), [(21.0,), (22.0,)])


def test_deduplication_affects_only_selected_partitions(spark, workspace):
    table = workspace.table_holding(
        make_df(spark, [OLD_READING, NEW_READING, UNDATED_READING] * 2)
    )
    maintenance.deduplicate(table, days=[CUT_OFF, None])
    assert_same_rows(
        table.read(), [OLD_READING, OLD_READING, NEW_READING, UNDATED_READING]
    )
    for _ in range(2):
        maintenance.deduplicate(table)
        assert_same_rows(table.read(), [OLD_READING, NEW_READING, UNDATED_READING])


def test_corrections_are_idempotent_and_rewrite_only_affected_partitions(
    spark, workspace
):
    table = workspace.table_holding(
        make_df(spark, [OLD_READING, NEW_READING, NEW_READING, UNDATED_READING])
    )
    corrected = (*NEW_READING[:2], None, 60.0, NEW_READING[4])
    corrections_df = make_df(
        spark,
        [(2, START, "upsert", *corrected), (1, START, "delete", *NEW_READING)],
        CORRECTION,
    )
    for _ in range(2):
        maintenance.apply_corrections(table, corrections_df)
        assert_same_rows(table.read(), [OLD_READING, corrected, UNDATED_READING])
    assert rewritten_days(table) == {"2025-03-10"}


@pytest.mark.parametrize("files", [1, 12])
def test_compaction_reaches_target_file_size_and_preserves_rows(
    spark, workspace, fleet_dir, files
):
    readings_df = READINGS.read(spark, fleet_dir)
    table = workspace.table_holding(readings_df.repartition(files))
    before = {
        row.day: row for row in aggregate_file_stats(table.scan(), "day").collect()
    }
    maintenance.compact(table, target_bytes=20_000)
    for stats in aggregate_file_stats(table.scan(), "day").collect():
        assert (
            stats.files == math.ceil(before[stats.day].bytes / 20_000)
            and stats.largest < 30_000
        )
    assert_same_rows(table.read(), readings_df.collect())


def test_repeated_compaction_is_noop(spark, workspace):
    table = workspace.table_holding(
        make_df(spark, [OLD_READING, OLD_READING, NEW_READING]).repartition(3)
    )
    table.append(make_df(spark, [OLD_READING]))
    for _ in range(2):
        maintenance.compact(table)
        assert len(table.retired_folders()) == 1


def test_single_day_read_prunes_other_partitions(spark, workspace):
    table = workspace.table_holding(make_df(spark, [OLD_READING, NEW_READING]))
    [file] = Path(table.location).rglob("day=2025-03-09/*/*.parquet")
    file.write_text("made unreadable for the test")
    assert_same_rows(table.scan([CUT_OFF]).drop("day"), [NEW_READING])
    assert_same_rows(
        spark.table(table.name).where(col("day") == CUT_OFF).drop("day"), [NEW_READING]
    )


def test_compaction_report_covers_every_partition(spark, awkward_dir):
    report_df = upkeep.compact_table(spark, awkward_dir)
    assert report_df.where("files_after != 1 OR files_before < 1").isEmpty()
    assert not report_df.where("files_before > 1").isEmpty()
    expected_sql = """
        SELECT event_ts::DATE AS event_day, count(*) AS readings,
            count(DISTINCT device_id) AS devices,
            min(event_ts) AS first_ts, max(event_ts) AS last_ts
        FROM sensor_readings GROUP BY ALL"""
    assert_matches_sql(
        report_df.drop("files_before", "files_after"), expected_sql, awkward_dir
    )


def test_table_accepts_appends_after_rollback(spark, workspace):
    table = workspace.table_holding(make_df(spark, [OLD_READING, OLD_READING]))
    version = Backups(table).save()
    table.append(make_df(spark, [OLD_READING, UNDATED_READING]))
    assert_same_rows(Backups(table).restore(version), [("a", 3, 2), (None, 1, 0)])
    table.append(make_df(spark, [NEW_READING]))
    assert_same_rows(table.read(), [OLD_READING, OLD_READING, NEW_READING])


def test_rollback_compares_rows_only_in_rewritten_partitions(
    spark, workspace, monkeypatch
):
    table = workspace.table_holding(
        make_df(spark, [OLD_READING, NEW_READING, UNDATED_READING, UNDATED_READING])
    )
    version = Backups(table).save()
    maintenance.deduplicate(table)
    table.append(make_df(spark, [NEW_READING]))
    monkeypatch.setattr(
        changes, "changes_between", diff_spy := Mock(wraps=changes.changes_between)
    )
    Backups(table).restore(version)
    [((backup_df, current_df), _)] = diff_spy.call_args_list
    assert_same_rows(backup_df, [UNDATED_READING, UNDATED_READING])
    assert_same_rows(current_df, [UNDATED_READING])
    assert_same_rows(
        table.read(), [OLD_READING, NEW_READING, UNDATED_READING, UNDATED_READING]
    )


@pytest.mark.parametrize("lists_files", [True, False])
def test_rollback_rewrites_only_changed_partitions(
    spark, workspace, monkeypatch, lists_files
):
    expired_row = ("", at(days=-1), -0.0, None, 1)
    late_row = (None, at(days=2), None, math.inf, 1)
    original_rows = [
        expired_row,
        OLD_READING,
        OLD_READING,
        NEW_READING,
        UNDATED_READING,
    ]
    table = workspace.table_holding(make_df(spark, original_rows))
    with monkeypatch.context() as patch:
        if not lists_files:
            patch.setattr(Folder, "write_once", Mock())
        version = Backups(table).save()
    table.rewrite(lambda df: df.limit(0), ["2025-03-08"])
    table.rewrite(lambda df: df.coalesce(1), ["2025-03-09"])
    table.rewrite(
        lambda _: make_df(spark, [(None, None, None, math.nan, None)]), [None]
    )
    table.append(make_df(spark, [late_row]))
    folders = {day: table.folder_of(day) for day in table.days()}

    assert_same_rows(
        Backups(table).restore(version), [("", 0, 1), ("a", 3, 3), (None, 2, 1)]
    )
    assert_same_rows(table.read(), original_rows)
    changed_days = {
        day for day, folder in folders.items() if table.folder_of(day) != folder
    }
    assert changed_days == {"2025-03-08", "2025-03-11", None}


def test_backup_includes_column_added_by_another_writer(spark, workspace):
    table = workspace.table_holding(make_df(spark, [OLD_READING]))
    other_writer = workspace.day_table()
    other_writer.add_column("battery", "double")
    other_writer.append(make_df(spark, [NEW_READING]).withColumn("battery", lit(9.0)))
    assert_same_rows(
        Backups(table).read(Backups(table).save()),
        [(*OLD_READING, None), (*NEW_READING, 9.0)],
    )


def test_table_versions_store_and_scan_pre_append_rows_once(spark, tmp_path, capsys):
    messages = [(0, START, encode_reading("a", at(), 26.0)), (1, START, None)]
    datasets = {
        READINGS.name: [OLD_READING, OLD_READING, UNDATED_READING, UNDATED_READING],
        MESSAGES.name: messages,
    }
    versions_df = upkeep.read_table_versions(spark, write_datasets(tmp_path, datasets))
    device_rows = [(1, "a", 2, 20.0), (2, "a", 3, 22.0), (3, "a", 2, 23.0)]
    null_device_rows = [(1, None, 2, None), (2, None, 2, None), (3, None, 1, None)]
    assert_same_rows(versions_df, device_rows + null_device_rows)

    num_initial = 4
    num_appended = 1
    num_deduplicated = 3
    assert (
        spark.read.parquet(*versions_df.inputFiles()).count()
        == num_initial + num_appended + num_deduplicated
    )
    versions_df.explain()
    executed_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert executed_plan.count("FileScan") == executed_plan.count("(1 paths)") == 3


def test_expiry_counts_each_row_once_despite_failures_and_late_data(
    spark, workspace, monkeypatch
):
    table = workspace.table_holding(
        make_df(spark, [OLD_READING, NEW_READING, UNDATED_READING])
    )
    summaries = workspace.day_table(
        "summaries", maintenance.DAILY_SUMMARY_SCHEMA, "event_day"
    )
    retained_metrics = [("a", CUT_OFF, "raw", 1, 30.0), (None, None, "raw", 1, None)]

    with fail_once(monkeypatch, table):
        maintenance.expire(table, summaries, CUT_OFF)
    metrics_df = maintenance.compute_daily_metrics_across_tiers(table, summaries)
    assert_same_rows(
        metrics_df, [("a", START.date(), "raw", 1, 20.0), *retained_metrics]
    )

    maintenance.expire(table, summaries, CUT_OFF)
    table.append(
        make_df(spark, [("a", at(hours=1), 23.0, 50.0, 3), ("a", at(), None, 50.0, 4)])
    )
    for _ in range(2):
        maintenance.expire(table, summaries, CUT_OFF)
    metrics_df = maintenance.compute_daily_metrics_across_tiers(table, summaries)
    assert_same_rows(
        metrics_df, [("a", START.date(), "summary", 3, 21.5), *retained_metrics]
    )
    assert_same_rows(table.read(), [NEW_READING, UNDATED_READING])


def test_reprocessing_appends_each_repair_once_despite_failures(
    spark, workspace, monkeypatch
):
    table = workspace.day_table()
    rejects = workspace.day_table("quarantine", REJECTED_MESSAGE, "logged_at")
    repairs = workspace.day_table("repairs", quarantine.LISTED_REPAIR_SCHEMA)

    def quarantine_messages(first_offset, *timestamps):
        log_df = make_log_df(
            spark, [payload(timestamp=ts) for ts in timestamps], first_offset
        )
        rejects.append(parsing.parse_messages(log_df))

    quarantine_messages(
        0, '"2025-03-09 02:30Z"', '"2025-02-30 02:30"', "-174148740", "1741487400.0"
    )
    with fail_once(monkeypatch, rejects):
        quarantine.reprocess(rejects, table, repairs)
    quarantine_messages(10, "1741487400")
    with fail_once(monkeypatch, repairs, "append"):
        quarantine.reprocess(rejects, table, repairs)
    with fail_once(monkeypatch, table):
        quarantine.reprocess(rejects, table, repairs)
    quarantine_messages(11, "1741487400001")
    with fail_once(monkeypatch, repairs, "_tell_catalog"):
        quarantine.reprocess(rejects, table, repairs)
    for _ in range(2):
        quarantine.reprocess(rejects, table, repairs)
        assert_same_rows(
            repairs.read().select("log_offset", "repair"),
            [(0, "space"), (10, "epoch_seconds"), (11, "epoch_millis")],
        )

    expected_timestamps = [at(hours=2.5), at(hours=2.5), at(hours=2.5, milliseconds=1)]
    assert_same_rows(table.read().select("event_ts"), zip(expected_timestamps))
    assert_same_rows(rejects.read().select("log_offset"), [(1,), (2,), (3,)])


def test_commit_history_accounts_for_every_ingested_reading(spark, awkward_dir):
    history = upkeep.table_commit_history(spark, awkward_dir).collect()
    assert [row.batch for row in history] == [0, 1, 2]
    assert all(row.rows >= row.files > 0 and row.bytes > 0 for row in history)
    num_valid = parsing.parse_valid_readings(MESSAGES.read(spark, awkward_dir)).count()
    assert sum(row.rows for row in history) == num_valid
