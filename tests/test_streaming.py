"""Tests for streaming jobs: intermediate results between micro-batches and restart recovery."""

import json
import time
from collections import Counter
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sensorlake.operators import maintenance
from sensorlake.operators.parsing import parse_valid_readings
from sensorlake.plans import ingest as ingest_jobs
from sensorlake.plans import sql, streams
from sensorlake.schema import MESSAGE, POSITION, REJECTED_MESSAGE
from sensorlake.sources.checkpoints import Checkpoint
from sensorlake.sources.datasets import ARCHIVES, MESSAGES, READINGS
from sensorlake.sources.topics import ParquetLog, kafka_records_to_messages
from sensorlake.streaming import (
    alerts,
    devices,
    ingest,
    metrics,
    sessions,
    silence,
    windows,
)
from tests.builders import at, make_df, payload, encode_reading, write_datasets
from tests.compare import assert_matches_sql, assert_same_rows


class FakeMessageLog:
    """A Parquet-backed test log that accepts messages as (arrival time, payload) tuples."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._log = ParquetLog(str(folder / "log"))
        self._sent = 0

    def send(self, *messages):
        rows = [
            (offset, *message) for offset, message in enumerate(messages, self._sent)
        ]
        self._sent += len(rows)
        self._log.append(make_df(self._spark, rows, MESSAGE))
        return self._log.stream(self._spark)


@pytest.fixture
def feed(spark, tmp_path):
    return FakeMessageLog(spark, tmp_path)


def on_time(device_id, hours, temperature=21.5):
    return at(hours=hours), encode_reading(device_id, at(hours=hours), temperature)


def make_heat_alarm(workspace):
    return alerts.HeatAlarm(workspace.day_table("heat", alerts.HEAT_EVENT, day_of=None))


def fail_once_after_commit(monkeypatch, table, method_name):
    """Inject a one-time failure between the table commit and the checkpoint commit."""
    commit = getattr(table, method_name)

    def commit_then_fail(*args, **kwargs):
        commit(*args, **kwargs)
        monkeypatch.undo()
        raise ConnectionError

    monkeypatch.setattr(table, method_name, commit_then_fail)
    return pytest.raises(StreamingQueryException, match="ConnectionError")


def test_running_ingest_commits_on_trigger_and_counts_rejects(
    spark, workspace, tmp_path
):
    assert Checkpoint("anywhere").interval == "5 seconds"
    topic = workspace.topic()
    table = workspace.table()
    checkpoint = Checkpoint(str(tmp_path), interval="100 milliseconds")
    query = ingest.start_ingest(topic.stream(spark), table, checkpoint)
    try:
        lines_df = make_df(
            spark, [(payload().decode(),), ("junk",)], {"message": "string"}
        )
        topic.publish(lines_df.coalesce(1))
        deadline = time.monotonic() + 60
        while not (
            nonempty_progress := [p for p in query.recentProgress if p.numInputRows]
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.1)
    finally:
        query.stop()
    assert table.read().count() == 1
    assert json.loads(nonempty_progress[0].json)["observedMetrics"]["ingest"] == {
        "messages": 2,
        "rejected": 1,
    }


def test_running_ingest_continues_after_table_maintenance(workspace, feed, tmp_path):
    stream_df = feed.send(on_time("a", 1), on_time("a", 1))
    table = workspace.day_table()
    checkpoint = Checkpoint(str(tmp_path / "progress"), interval="100 milliseconds")
    query = ingest.start_ingest(stream_df, workspace.day_table(), checkpoint)
    try:
        query.processAllAvailable()
        maintenance.deduplicate(table)
        table.add_column("battery", "double")
        feed.send(on_time("a", 2))
        query.processAllAvailable()
    finally:
        query.stop()
    stored_df = table.read().select("event_ts", "battery")
    assert_same_rows(stored_df, [(at(hours=1), None), (at(hours=2), None)])


def test_resumed_ingest_reads_only_new_messages(workspace, feed):
    table = workspace.table()
    for new_count, expected_total in ((2, 2), (3, 5), (0, 5)):
        stream_df = feed.send(*[on_time("a", 1)] * new_count)
        query = ingest.start_ingest(stream_df, table, workspace.checkpoint())
        query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress) == new_count
        )
        assert table.read().count() == expected_total


def test_merge_is_idempotent_across_checkpoints(workspace, feed):
    table = workspace.day_table()
    stream_df = feed.send(
        on_time("a", 1, 20.0), on_time("a", 1, 30.0), on_time("a", 30, 25.0)
    )
    for run_name in ("first", "second"):
        ingest.start_merge(
            stream_df, table, workspace.checkpoint(run_name)
        ).awaitTermination()
        assert_same_rows(table.read().select("temperature"), [(20.0,), (25.0,)])


def test_retried_ingest_with_quarantine_writes_no_duplicates(
    workspace, feed, monkeypatch
):
    table = workspace.day_table()
    quarantine = workspace.day_table("quarantine", REJECTED_MESSAGE, "logged_at")
    args = (
        feed.send(on_time("a", 1), (at(), b"\xff")),
        table,
        quarantine,
        workspace.checkpoint(),
    )
    with fail_once_after_commit(monkeypatch, table, "append"):
        ingest.start_ingest_with_quarantine(*args).awaitTermination()
    ingest.start_ingest_with_quarantine(*args).awaitTermination()
    assert table.read().count() == 1
    assert_same_rows(quarantine.read(), [(1, at(), b"\xff", "malformed_json")])


def test_aggregate_counts_retried_batch_once_and_includes_late_data(
    workspace, feed, monkeypatch
):
    hourly = workspace.aggregate(windows.tumbling_windows(), "hourly")
    stream_df = feed.send(on_time("a", 2, 20.0), on_time("a", 50, 25.0))
    with fail_once_after_commit(monkeypatch, hourly.parts, "append"):
        hourly.start(
            parse_valid_readings(stream_df), workspace.checkpoint()
        ).awaitTermination()
    stream_df = feed.send(on_time("a", 2.5, 22.0))
    hourly.start(
        parse_valid_readings(stream_df), workspace.checkpoint()
    ).awaitTermination()
    expected = [(at(hours=2), 2, 21.0), (at(hours=50), 1, 25.0)]
    columns = "window_start", "readings", "avg_temperature"
    assert_same_rows(hourly.read().select(*columns), expected)
    hourly.compact()
    assert_same_rows(hourly.parts.read().select(*columns), expected)


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_running_average,
        streams.stream_latest_by_device,
        streams.stream_tumbling_windows,
        streams.refresh_hourly_rollup,
        streams.stream_silent_devices,
        streams.stream_heat_episodes,
        streams.stream_baseline_alerts,
        streams.stream_deduplicate,
    ],
)
def test_incremental_batch_writes_only_new_rows(spark, tmp_path, awkward_dir, job):
    data_dir = str(tmp_path)
    store_dir = tmp_path / "store"
    for dataset in (MESSAGES, READINGS):
        dataset.log(data_dir).append(dataset.read(spark, awkward_dir))
    job(spark, data_dir, str(store_dir))
    old_files = set(store_dir.rglob("*.parquet"))
    message = 10**6, at(), encode_reading("sensor_2", at(seconds=7), 99.0)
    MESSAGES.log(data_dir).append(make_df(spark, [message], MESSAGE))
    job(spark, data_dir, str(store_dir))
    written = [
        pq.ParquetFile(file).read()
        for file in set(store_dir.rglob("*.parquet")) - old_files
    ]
    assert [rows["device_id"].to_pylist() for rows in written] == [["sensor_2"]]


def test_streams_handle_min_and_max_timestamp_years(workspace, feed):
    sliding = workspace.aggregate(windows.sliding_windows(), "s")
    deliveries = workspace.day_table()
    timestamps = ('"0000-01-01T00:00"', '"9999-12-31T23:59"')
    for _ in range(2):
        stream_df = feed.send(*((at(), payload(timestamp=ts)) for ts in timestamps))
        sliding.start(
            parse_valid_readings(stream_df), workspace.checkpoint("fold")
        ).awaitTermination()
        ingest.start_merge(
            stream_df, deliveries, workspace.checkpoint("merge")
        ).awaitTermination()
        sliding.compact()
    deliveries.append(deliveries.read())
    maintenance.compact(deliveries)
    maintenance.deduplicate(deliveries)
    assert_same_rows(deliveries.read().selectExpr("year(event_ts)"), [(0,), (9999,)])
    assert_same_rows(
        sliding.read().selectExpr("year(window_start)", "readings"),
        [(year, 2) for year in (-1, -1, 0, 9999, 9999, 9999)],
    )


def test_running_average_is_correct_after_batch_retry(workspace, feed, monkeypatch):
    table = workspace.aggregate(devices.running_averages(), "averages")

    def run(*messages):
        table.start(
            parse_valid_readings(feed.send(*messages)), workspace.checkpoint()
        ).awaitTermination()

    with fail_once_after_commit(monkeypatch, table.parts, "append"):
        run(on_time("a", 1, 20.0))
    assert_same_rows(table.read(), [("a", 1, 20.0)])
    table.compact_every = 2
    run(on_time("a", 0, 30.0))
    for df in (table.read(), table.parts.read()):
        assert_same_rows(df, [("a", 2, 25.0)])


def test_late_reading_merges_sessions_across_midnight(workspace, feed):
    table = workspace.aggregate(sessions.sessions(), "sessions")
    for hours, expected_spans in (
        ((23, 25), [(23, 23), (25, 25)]),
        ((24,), [(23, 25)]),
    ):
        stream_df = feed.send(*(on_time("a", hour) for hour in hours))
        table.start(
            parse_valid_readings(stream_df), workspace.checkpoint()
        ).awaitTermination()
        table.compact()
        assert_same_rows(
            table.read().select("start_ts", "last_ts"),
            [(at(hours=start), at(hours=last)) for start, last in expected_spans],
        )


def test_readings_after_grace_period_go_to_late_table(workspace, feed):
    table = workspace.aggregate(windows.fleet_windows(), "windows")
    late_table = workspace.day_table("late", windows.LATE_READING, "logged_at")
    for arrival_ts, temperature in (
        (at(minutes=15), 20.0),
        (at(minutes=15, microseconds=1), 30.0),
    ):
        stream_df = feed.send(
            (arrival_ts, encode_reading("a", at(minutes=4), temperature))
        )
        query = windows.start_windows_with_grace(
            stream_df, table, late_table, workspace.checkpoint()
        )
        query.awaitTermination()
    assert_same_rows(table.read().drop("temperatures"), [(at(), 1, 1, 20.0)])
    assert_same_rows(late_table.read().select("log_offset", "temperature"), [(1, 30.0)])


def test_single_job_writes_readings_and_metrics(workspace, feed):
    table = workspace.day_table()
    metrics_table = workspace.aggregate(metrics.ingest_metrics(), "m")
    for messages in ([(at(), None)], [(at(minutes=4), payload())] * 3):
        stream_df = feed.send(*messages)
        query = metrics.start_ingest_with_metrics(
            stream_df, table, metrics_table, workspace.checkpoint()
        )
        query.awaitTermination()
    assert table.read().count() == 3
    assert_same_rows(
        metrics_table.read(),
        [
            (at(), "malformed_json", 1, 0, 0.25),
            (at(), "accepted", 3, 3 * len(payload()), 0.75),
        ],
    )


def test_gap_is_reported_before_device_resumes(workspace, feed):
    gaps = workspace.aggregate(silence.silences(), "gaps")
    steps = [
        ([on_time("a", 0), (at(hours=2), b"junk")], []),
        ([(at(hours=3), b"junk")], [("a", at(), None)]),
        ([on_time("a", 5)], [("a", at(), at(hours=5))]),
        ([on_time("a", 2)], [("a", at(hours=2), at(hours=5))]),
        ([on_time("a", 3), on_time("a", -30)], [("a", at(hours=-30), at())]),
    ]
    for messages, expected_gaps in steps:
        stream_df = feed.send(*messages)
        gaps.start(stream_df, workspace.checkpoint()).awaitTermination()
        assert_same_rows(gaps.read(), expected_gaps)


def test_heat_episode_stays_open_across_restarts(workspace, feed):
    alarm = make_heat_alarm(workspace)
    steps = [
        ({0: 30.0, 1: 31.0}, [(1, at(hours=1), None, 1, 31.0)]),
        ({2: 33.0, 3: 28.0}, [(1, at(hours=1), None, 3, 33.0)]),
        (
            {4: 27.0, 5: 30.5},
            [(1, at(hours=1), at(hours=4), 3, 33.0), (5, at(hours=5), None, 1, 30.5)],
        ),
    ]
    for temperature_by_hour, expected_episodes in steps:
        stream_df = feed.send(
            *(on_time("a", *reading) for reading in temperature_by_hour.items())
        )
        workspace.checkpoint().for_each_batch(stream_df, alarm.add).awaitTermination()
        assert_same_rows(alarm.episodes().drop("device_id"), expected_episodes)


def test_file_topic_supports_metrics_but_fails_when_offsets_are_required(
    spark, workspace
):
    topic = workspace.topic()
    table = workspace.day_table()
    lines = [
        (encode_reading("a", at(), temperature).decode(),)
        for temperature in (31, 27, 32, 27)
    ]
    topic.publish(make_df(spark, lines, {"message": "string"}).coalesce(1))
    stream_df = topic.stream(spark)
    metrics_table = workspace.aggregate(metrics.ingest_metrics(), "m")
    query = metrics.start_ingest_with_metrics(
        stream_df, table, metrics_table, workspace.checkpoint()
    )
    query.awaitTermination()
    assert_same_rows(
        metrics_table.read().select("outcome", "messages"), [("accepted", 4)]
    )
    with pytest.raises(StreamingQueryException, match="need a topic with offsets"):
        query = workspace.checkpoint("heat").for_each_batch(
            stream_df, make_heat_alarm(workspace).add
        )
        query.awaitTermination()


def test_shuffled_backlog_is_processed_in_bounded_ordered_batches(
    spark, workspace, awkward_dir
):
    log = workspace.log()
    alarm = make_heat_alarm(workspace)
    batch_sizes = []
    log.append(MESSAGES.read(spark, awkward_dir).repartition(3))
    deliveries = workspace.day_table("deliveries", ingest.DELIVERY)

    def process_batch(batch_df, batch_id):
        batch_sizes.append(batch_df.count())
        ingest.merge(deliveries, batch_df, batch_id)
        if len(batch_sizes) == 2:
            raise ConnectionError
        alarm.add(batch_df, batch_id)

    start_query = partial(
        log.for_each_range, spark, workspace.checkpoint(), process_batch
    )
    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        start_query(messages_per_batch=500).awaitTermination()
    start_query(messages_per_batch=900).awaitTermination()
    assert batch_sizes == [500] * 6
    assert_matches_sql(
        alarm.episodes(), sql.statement("stream_heat_episodes"), awkward_dir
    )
    assert_matches_sql(
        deliveries.read(), sql.statement("stream_deduplicate"), awkward_dir
    )


def test_backfill_loads_late_and_reuploaded_archives_once(spark, tmp_path):
    line1, line2, line3 = (payload(record_id=str(n)).decode() for n in (1, 2, 3))
    uploads = [
        ("a", f"{line1}\n{line2[:9]}"),
        ("b", line3),
        ("a", f"{line1}\n{line2}\n{line1}"),
    ]
    archives = [(n, name, at(), text) for n, (name, text) in enumerate(uploads)]
    for count, expected_ids in (
        (1, [1]),
        (2, [1, 3]),
        (3, [1, 1, 2, 3]),
        (3, [1, 1, 2, 3]),
    ):
        data_dir = write_datasets(tmp_path, {ARCHIVES.name: archives[:count]})
        result_df = ingest_jobs.backfill_from_archives(
            spark, data_dir, str(tmp_path / "store")
        )
        assert_same_rows(result_df.select("record_id"), zip(expected_ids))


def test_results_are_independent_of_batch_boundaries(
    spark, workspace, awkward_dir, tiny_slices
):
    gaps = workspace.aggregate(silence.silences(), "gaps")
    alarm = make_heat_alarm(workspace)
    deliveries = workspace.day_table("deliveries", ingest.DELIVERY)
    for stream_df in workspace.deliver(
        MESSAGES.read(spark, awkward_dir), "log_offset", portions=5
    ):
        for query in (
            gaps.start(stream_df, workspace.checkpoint("gaps")),
            workspace.checkpoint("heat").for_each_batch(stream_df, alarm.add),
            ingest.start_merge(
                stream_df, deliveries, workspace.checkpoint("deliveries")
            ),
        ):
            query.awaitTermination()
    for result_df, job_name in (
        (gaps.read(), "stream_silent_devices"),
        (alarm.episodes(), "stream_heat_episodes"),
        (deliveries.read(), "stream_deduplicate"),
    ):
        assert_matches_sql(result_df, sql.statement(job_name), awkward_dir)


def assert_busiest_within_bounds(result_df, exact_counts):
    total = exact_counts.total()
    reported = {row.device_id: row for row in result_df.collect()}
    heavy_hitters = {
        device for device, count in exact_counts.items() if count >= 0.0025 * total
    }
    assert heavy_hitters <= reported.keys()
    for device, row in reported.items():
        assert exact_counts[device] >= 0.002 * total
        assert abs(row.approx_readings - exact_counts[device]) <= 0.0005 * total
        assert row.total_readings == total


def test_finds_busiest_devices_in_edge_case_data(spark, awkward_dir):
    readings = (
        READINGS.read(spark, awkward_dir).where("device_id IS NOT NULL").collect()
    )
    result_df = streams.approx_busiest_devices(spark, awkward_dir)
    assert_busiest_within_bounds(result_df, Counter(row.device_id for row in readings))


def test_finds_busiest_devices_when_cardinality_exceeds_sketch_capacity(
    spark, workspace
):
    device_expr = (
        "if(id % 4 = 0, 'busy_' || floor(sqrt(id % 9973)), 'rare_' || id) AS device_id"
    )
    readings_df = spark.range(400_000).selectExpr(device_expr, "id")
    table = workspace.day_table("busiest", devices.BUSY_DEVICE, day_of=None)
    for stream_df in workspace.deliver(readings_df, "id", portions=3):
        devices.start_busiest_devices(
            stream_df, table, workspace.checkpoint()
        ).awaitTermination()
    assert_busiest_within_bounds(
        table.read(), Counter(readings_df.toArrow()["device_id"].to_pylist())
    )
    state_files = Path(workspace.checkpoint().path).glob("state/**/*.delta")
    assert max(file.stat().st_size for file in state_files) < 400_000


def test_kafka_records_convert_to_messages_with_unique_offsets(spark):
    arrival_ts = datetime(2025, 3, 9, 2, 30, 0, 123457, UTC)
    records_df = spark.createDataFrame(
        [
            (0, 5, arrival_ts, b"a"),
            (70_000, 5, arrival_ts, None),
            (0, 6, arrival_ts, b""),
        ],
        "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY",
    )
    messages_df = kafka_records_to_messages(records_df)
    logged_at = arrival_ts.replace(tzinfo=None)
    assert dict(messages_df.dtypes) == MESSAGE | POSITION
    assert [row[1:] for row in messages_df.orderBy("log_offset").collect()] == [
        (logged_at, b"a", 0, 5),
        (logged_at, None, 70_000, 5),
        (logged_at, b"", 0, 6),
    ]
    assert messages_df.select("log_offset").distinct().count() == 3
