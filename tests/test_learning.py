"""Test that models outperform their baselines on held-out data without data leakage."""

import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from sensorlake.learning import anomalies, faults, forecast, humidity, profiles
from sensorlake.plans import models
from sensorlake.sources.datasets import FAULT_REPORTS, READINGS
from tests.builders import at, make_df
from tests.compare import assert_matches_sql, assert_same_rows

PLAUSIBLE_READINGS_CTE = """
    WITH plausible AS (
        SELECT * FROM sensor_readings
        WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND temperature BETWEEN 15 AND 35
    )"""
MARCH_11 = date(2025, 3, 11)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("folder", ["fleet_dir", "awkward_dir"])
def test_clustering_converges_and_outperforms_peak_hour_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    readings = to_pandas(
        READINGS.read(spark, data_dir).where("temperature BETWEEN 15 AND 35")
    )
    features = readings.pivot_table(
        "temperature", "device_id", readings.event_ts.dt.hour
    ).dropna()
    features = features.sub(features.mean(axis=1), axis=0)
    result = to_pandas(models.cluster_daily_profiles(spark, data_dir))
    result = result.set_index("device_id").sort_index()
    assert list(result.index) == list(features.index) and set(result.cluster_id) == {
        0,
        1,
        2,
        3,
    }

    centroids = features.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[range(len(result)), result.cluster_id]
    assert result.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.99
    baseline_residuals = features - features.groupby(
        features.to_numpy().argmax(axis=1) // 6
    ).transform("mean")
    assert (result.distance**2).sum() <= (baseline_residuals**2).to_numpy().sum() + 1e-9


@pytest.mark.parametrize("kinds", [1, 3, 4])
def test_assigns_one_cluster_per_distinct_profile_up_to_k(spark, kinds):
    rows = [
        (
            f"{profile}{copy}",
            at(hours=hour),
            20.1 + copy + (profile + 1) * (hour == 3),
            None,
            None,
        )
        for profile in range(kinds)
        for copy in range(3)
        for hour in range(24)
    ]
    result = profiles.cluster_daily_profiles(make_df(spark, rows)).collect()
    assert len({row.cluster_id for row in result}) == kinds
    assert max(row.distance for row in result) < 1e-9
    reordered_df = make_df(spark, rows[::-1]).repartition(3)
    assert_same_rows(profiles.cluster_daily_profiles(reordered_df), result)


def test_forecast_outperforms_device_mean(spark, fleet_dir):
    result = to_pandas(models.forecast_hourly_temperature(spark, fleet_dir))
    mae = result[["forecast", "baseline"]].sub(result.actual, axis=0).abs().mean()
    assert result.actual.count() >= 200
    assert mae.forecast <= 0.7 * mae.baseline


def test_forecast_covers_every_hour_without_data_leakage(spark, awkward_dir):
    readings_df = READINGS.read(spark, awkward_dir)
    result_df = forecast.forecast_day(readings_df, MARCH_11)
    expected_sql = f"""{PLAUSIBLE_READINGS_CTE}
        SELECT device_id, hour_start, baseline, actual
        FROM (
            SELECT device_id, avg(temperature) AS baseline,
                TIMESTAMP '2025-03-11' + to_hours(unnest(range(24))) AS hour_start
            FROM plausible WHERE event_ts < '2025-03-11' GROUP BY device_id HAVING count(*) >= 100
        ) LEFT JOIN (
            SELECT device_id, date_trunc('hour', event_ts) AS hour_start, avg(temperature) AS actual
            FROM plausible GROUP BY ALL
        ) USING (device_id, hour_start)"""
    assert_matches_sql(result_df.drop("forecast"), expected_sql, awkward_dir)
    assert np.isfinite(to_pandas(result_df).forecast).all()
    no_holdout_df = forecast.forecast_day(
        readings_df.where("event_ts < '2025-03-11'"), MARCH_11
    )
    assert_same_rows(no_holdout_df.drop("actual"), result_df.drop("actual").collect())


def test_humidity_imputation_outperforms_device_mean(spark, fleet_dir):
    range_filter = "temperature BETWEEN 15 AND 35 AND humidity BETWEEN 40 AND 80"
    history_df = READINGS.read(spark, fleet_dir).where("event_ts < '2025-03-13'")
    train = to_pandas(history_df.where(range_filter))
    test = to_pandas(
        models.impute_humidity(spark, fleet_dir).where("row_role = 'test'")
    )
    device_mean = test.device_id.map(train.groupby("device_id").humidity.mean())
    assert len(test) >= 200
    error = np.linalg.norm(test.predicted_humidity - test.humidity)
    assert error <= 0.7 * np.linalg.norm(device_mean - test.humidity)


def test_imputation_covers_non_training_rows_without_target_leakage(spark, awkward_dir):
    readings_df = READINGS.read(spark, awkward_dir)
    result_df = humidity.impute_humidity(readings_df, MARCH_11)
    expected_sql = f"""{PLAUSIBLE_READINGS_CTE}
        SELECT * EXCLUDE (trains), if(humidity BETWEEN 40 AND 80, 'test', 'fill') AS row_role
        FROM (
            SELECT *, humidity BETWEEN 40 AND 80 AND event_ts < '2025-03-11' AS trains
            FROM plausible
        )
        QUALIFY count(*) FILTER (trains) OVER (PARTITION BY device_id) >= 30
            AND trains IS NOT true"""
    assert_matches_sql(result_df.drop("predicted_humidity"), expected_sql, awkward_dir)
    assert to_pandas(result_df).predicted_humidity.between(40, 80).all()
    masked_df = readings_df.withColumn(
        "humidity", expr("if(event_ts < '2025-03-11', humidity, NULL)")
    )
    no_holdout_df = humidity.impute_humidity(masked_df, MARCH_11).drop(
        "humidity", "row_role"
    )
    assert_same_rows(no_holdout_df, result_df.drop("humidity", "row_role").collect())


def test_fault_scores_have_high_auc_on_held_out_days(spark, fleet_dir):
    scored_df = models.classify_faulty_days(spark, fleet_dir).where(
        col("event_day") >= MARCH_11
    )
    faulty_scores = to_pandas(scored_df.where("label")).fault_score.to_numpy()
    healthy_scores = to_pandas(scored_df.where("NOT label")).fault_score.to_numpy()
    roc_auc = (np.sign(faulty_scores[:, None] - healthy_scores).mean() + 1) / 2
    assert roc_auc >= 0.9


@pytest.mark.parametrize("known", ["true", "is_faulty", "false"])
def test_fault_scores_cover_every_day_without_label_leakage(spark, awkward_dir, known):
    readings_df = READINGS.read(spark, awkward_dir)
    reports_df = FAULT_REPORTS.read(spark, awkward_dir).where(known)
    result_df = faults.score_faulty_days(readings_df, reports_df, MARCH_11).drop(
        "label"
    )
    assert to_pandas(result_df).fault_score.between(0, 1).all()
    train_reports_df = reports_df.where(col("event_day") < MARCH_11)
    no_holdout_df = faults.score_faulty_days(readings_df, train_reports_df, MARCH_11)
    assert_same_rows(no_holdout_df.drop("label"), result_df.collect())


def test_daily_label_comes_from_latest_non_null_report(spark, awkward_dir):
    expected_sql = """
        SELECT * FROM (
            SELECT device_id, event_ts::DATE AS event_day, count(*) AS readings FROM sensor_readings
            WHERE device_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY ALL
        ) LEFT JOIN (
            SELECT device_id, event_day, arg_max(is_faulty, report_id) AS label FROM fault_reports
            WHERE is_faulty IS NOT NULL GROUP BY ALL
        ) USING (device_id, event_day)"""
    result_df = models.classify_faulty_days(spark, awkward_dir)
    assert_matches_sql(result_df.drop("fault_score"), expected_sql, awkward_dir)


def test_detects_only_injected_anomalies(spark):
    rng = random.Random(0)
    rows = []
    for device in ("steady", "damp", "paused", "blip", "failing"):
        for step in range(10 * 24 * 4):
            hours = step / 4
            weather = 4 * math.sin(hours / 10)
            temperature = (
                25 + 3 * math.sin(math.tau * hours / 24) + weather + rng.gauss(0, 0.1)
            )
            # In a warm period, the "damp" device reports humidity that is normal for cool weather.
            humidity_pct = (
                60
                - 2 * (temperature - 25)
                + 12 * (device == "damp" and 140 <= hours < 143)
            )
            if (device == "blip" and hours == 50) or (
                device == "failing" and 50 <= hours < 54
            ):
                humidity_pct = 0.0
            if not (device == "paused" and 100 <= hours < 120):
                rows.append((device, at(hours=hours), temperature, humidity_pct, step))
    intervals_df = anomalies.detect_anomalous_intervals(make_df(spark, rows))
    assert_same_rows(
        intervals_df.drop("score"),
        [
            ("damp", at(hours=140), at(hours=143), 3, 12, "humidity"),
            ("paused", at(hours=120), at(hours=121), 1, 4, "pause"),
            ("failing", at(hours=50), at(hours=54), 4, 16, "lost"),
        ],
    )


@pytest.mark.parametrize("season_hours", [anomalies.SEASON_HOURS, 30 * 24])
def test_anomaly_at_month_start_is_scored_against_previous_month(
    spark, monkeypatch, season_hours
):
    monkeypatch.setattr(anomalies, "SEASON_HOURS", season_hours)
    rng, april_start = random.Random(0), at(days=23)
    rows = [
        (
            "a",
            at(days=23, hours=hour),
            80.0 if hour >= 0 else rng.gauss(22, 0.3),
            50.0,
            0,
        )
        for hour in range(-30 * 24, 7)
    ]
    intervals_df = anomalies.detect_anomalous_intervals(make_df(spark, rows))
    assert_same_rows(
        intervals_df.select("start_ts", "unusual_hours"), [(april_start, 7)]
    )


def test_anomalous_intervals_align_with_reported_faults(spark, fleet_dir):
    intervals = models.learn_unusual_patterns(spark, fleet_dir).collect()
    flagged_days = {(row.device_id, row.start_ts.date()) for row in intervals}
    labels = faults.get_latest_labels(FAULT_REPORTS.read(spark, fleet_dir)).collect()
    faulty_flags = [row[:2] in flagged_days for row in labels if row.label]
    healthy_flags = [row[:2] in flagged_days for row in labels if not row.label]
    assert np.mean(healthy_flags) < 0.1 and np.mean(faulty_flags) > 5 * np.mean(
        healthy_flags
    )


def test_hourly_anomaly_scores_are_finite_on_edge_case_data(spark, awkward_dir):
    scores = to_pandas(
        anomalies.score_hours(READINGS.read(spark, awkward_dir), min_hours=1)
    ).score
    assert len(scores) and np.isfinite(scores).all()
