"""Streaming jobs that update tables incrementally.

Each job processes the available data and stops. When rerun with the same `store`, it reads only the
files added to its dataset since the last run, so its cost is proportional to the new data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators.parsing import parse_valid_readings
from sensorlake.plans.workspace import FIRST_LOAD, Workspace
from sensorlake.sources.datasets import MESSAGES, READINGS
from sensorlake.streaming import (
    alerts,
    devices,
    ingest,
    metrics,
    sessions,
    silence,
    windows,
)
from sensorlake.streaming.folding import IncrementalAggregation


def stream_running_average(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain each device's row count and mean temperature directly from the log.

    The result matches `avg_temperature_by_device` on the ingested table, without scanning it.
    """
    readings = parse_valid_readings(MESSAGES.stream(spark, data_dir))
    return _run_streaming_aggregation(
        devices.running_averages(), readings, "averages", store
    )


def stream_latest_by_device(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain the latest reading per device from the log.

    This table backs a status page. A late-arriving reading never overwrites a newer one.
    """
    readings = parse_valid_readings(MESSAGES.stream(spark, data_dir))
    return _run_streaming_aggregation(
        devices.latest_readings(), readings, "latest_readings", store
    )


def approx_busiest_devices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Find the devices that send at least 0.25% of the readings, using a fixed-size sketch.

    This identifies heavy hitters without keeping a counter for every device.
    """
    workspace = Workspace(spark, store)
    table = workspace.day_table("busiest_devices", devices.BUSY_DEVICE, day_of=None)
    readings = READINGS.only("device_id").stream(spark, data_dir)
    devices.start_busiest_devices(
        readings, table, workspace.checkpoint()
    ).awaitTermination()
    return table.read()


def stream_deduplicate(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate the log, keeping the first delivery of each reading.

    Producers retry unconfirmed sends. A duplicate is dropped no matter how late it arrives, even if
    its measurements differ.
    """
    workspace = Workspace(spark, store)
    table = workspace.day_table("first_deliveries", ingest.DELIVERY)
    merge = partial(ingest.merge, table)
    MESSAGES.log(data_dir).for_each_range(
        spark, workspace.checkpoint(), merge
    ).awaitTermination()
    return table.read()


def stream_tumbling_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate temperature and humidity from the log per device in hourly tumbling windows.

    Windows are never finalized: a late-arriving reading updates the window for its event time.
    """
    readings = parse_valid_readings(MESSAGES.stream(spark, data_dir))
    return _run_streaming_aggregation(
        windows.tumbling_windows(), readings, "hourly_windows", store
    )


def stream_sliding_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate temperature per device in three-hour windows that slide every hour.

    Each reading contributes to three windows, no matter how late it arrives.
    """
    readings = READINGS.only("device_id", "event_ts", "temperature").stream(
        spark, data_dir
    )
    window_metrics = _run_streaming_aggregation(
        windows.sliding_windows(), readings, "sliding_windows", store
    )
    return window_metrics.drop("min_temperature")


def stream_session_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Group each device's readings into session windows.

    An inactivity gap of over an hour ends a session. A late-arriving reading that bridges the gap
    merges the adjacent sessions.
    """
    readings = READINGS.only("device_id", "event_ts", "temperature").stream(
        spark, data_dir
    )
    return _run_streaming_aggregation(
        sessions.sessions(), readings, "sessions", store
    ).drop("temperatures")


def stream_windows_with_late_output(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute five-minute fleet metrics, routing readings over ten minutes late to a side table.

    Use this when published metrics must not change. The side table and the `late` count show which
    readings were excluded.
    """
    workspace = Workspace(spark, store)
    table = workspace.aggregate(windows.fleet_windows(), "fleet_windows")
    late_table = workspace.day_table("late_readings", windows.LATE_READING, day_of=None)
    messages = MESSAGES.stream(spark, data_dir)
    windows.start_windows_with_grace(
        messages, table, late_table, workspace.checkpoint()
    ).awaitTermination()
    return table.read().drop("temperatures")


def refresh_hourly_rollup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Backfill the hourly rollup from the stored readings once, then refresh it from the log.

    Each refresh merges new readings into the hourly aggregates without rescanning old raw rows.
    """
    workspace = Workspace(spark, store)
    table = workspace.aggregate(windows.hourly_rollup(), "hourly_rollup")
    windows.build_hourly_rollup(READINGS.read(spark, data_dir), table, FIRST_LOAD)
    new_readings = parse_valid_readings(MESSAGES.stream(spark, data_dir))
    table.start(new_readings, workspace.checkpoint()).awaitTermination()
    return table.read()


def stream_heat_episodes(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Open an alert when a device's temperature exceeds 30 and close it when it drops below 28.

    This hysteresis prevents a device that fluctuates around 30 from raising an alert per reading.
    """
    workspace = Workspace(spark, store)
    alarm = alerts.HeatAlarm(
        workspace.day_table("heat_alerts", alerts.HEAT_EVENT, day_of=None)
    )
    log = MESSAGES.log(data_dir)
    log.for_each_range(spark, workspace.checkpoint(), alarm.add).awaitTermination()
    return alarm.episodes()


def stream_silent_devices(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Detect gaps of over two hours in which a device sent no valid message.

    Messages from other devices advance stream time, so ongoing gaps are reported too.
    """
    return _run_streaming_aggregation(
        silence.silences(), MESSAGES.stream(spark, data_dir), "silences", store
    )


def stream_baseline_alerts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Flag log readings over three standard deviations from their device's historical baseline.

    Baselines are computed per device, so one threshold works across different environments.
    """
    workspace = Workspace(spark, store)
    baselines = workspace.day_table("baselines", alerts.BASELINE, day_of=None)
    baselines.append(
        alerts.baselines(READINGS.read(spark, data_dir)).sort("device_id"), FIRST_LOAD
    )
    table = workspace.day_table("alerts", alerts.BASELINE_ALERT, day_of=None)
    readings = parse_valid_readings(MESSAGES.stream(spark, data_dir))
    query = alerts.start_baseline_alerts(
        readings, baselines, table, workspace.checkpoint()
    )
    query.awaitTermination()
    return table.read()


def stream_ingest_metrics(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the log and track message and byte counts by outcome in five-minute windows.

    A rising `share` for one reject reason is an early sign of a bad firmware release.
    """
    workspace = Workspace(spark, store)
    metrics_table = workspace.aggregate(metrics.ingest_metrics(), "ingest_metrics")
    readings_table = workspace.day_table(day_of=None)
    messages = MESSAGES.stream(spark, data_dir)
    query = metrics.start_ingest_with_metrics(
        messages, readings_table, metrics_table, workspace.checkpoint()
    )
    query.awaitTermination()
    return metrics_table.read()


def _run_streaming_aggregation(
    aggregation: IncrementalAggregation, stream: DataFrame, name: str, store: str | None
) -> DataFrame:
    """Run an incremental aggregation over the available stream data and return its result."""
    workspace = Workspace(stream.sparkSession, store)
    table = workspace.aggregate(aggregation, name)
    table.start(stream, workspace.checkpoint()).awaitTermination()
    return table.read()
