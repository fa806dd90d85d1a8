"""Tests for physical plan properties that determine job performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, lit

from sensorlake.operators import parsing, quality, selection, series, slicing, smoothing
from sensorlake.operators.joins import null_safe_join, apply_bloom_filter
from sensorlake.operators.ordered import SLICE_COLUMN, OrderedGroups
from sensorlake.operators.sketches import sample_per_device
from sensorlake.plans import jobs, messages, reports
from sensorlake.sources.scratch import materialize
from tests.builders import at, make_df, make_log_df, payload
from tests.compare import assert_same_rows

# The JVM does not JIT-compile methods above this size, and interpreting them is ten times slower.
MAX_COMPILED_METHOD_BYTES = 8_000

MESSAGE_JOBS = [job for job in jobs().values() if job.__module__ == messages.__name__]
WINDOW_OPERATORS = [
    series.rolling_temperature,
    series.time_weighted_daily_mean,
    series.resample_to_grid,
    smoothing.smooth_temperature,
    quality.counter_restarts,
    quality.stuck_runs,
]


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session configs, and unset them on teardown."""
    overridden_keys = []

    def set_configs(settings):
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_configs
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def make_skewed_readings(spark, hot_key_seconds_expr, num_rows=60_000):
    """Build a skewed readings DataFrame in which one device has a third of the rows."""
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 'flood', 'sensor_' || id % 300) AS device_id",
        f"TIMESTAMP_NTZ '2025-03-09' + INTERVAL 1 SECOND * if(id % 3 = 0, {hot_key_seconds_expr}, id)"
        " AS event_ts",
        "double(id % 7) AS temperature",
        "id AS record_id",
    )


def test_parsing_runs_each_json_parser_once_without_shuffle_or_python_udf(
    spark, awkward_dir, plan_of
):
    plan = plan_of(messages.drop_invalid(spark, awkward_dir))
    assert re.findall(r"from_json\((Map|Struct)", plan) == ["Map", "Struct"]
    assert "Exchange" not in plan and "Python" not in plan


def test_only_messages_with_type_mismatches_are_reparsed(spark):
    log_df = make_log_df(
        spark, [payload(), payload(firmware='"2.4"'), payload(humidity='"55"')]
    )
    assert_same_rows(
        parsing.with_fields(log_df).dropna(subset="tokens").select("log_offset"), [(2,)]
    )


@pytest.mark.parametrize("job", MESSAGE_JOBS)
def test_filter_pushdown_does_not_duplicate_json_parsing(
    spark, awkward_dir, plan_of, job
):
    parsers = re.findall(r"from_json\((Map|Struct)", plan_of(job(spark, awkward_dir)))
    assert len(parsers) == len(set(parsers))


@pytest.mark.parametrize("job", MESSAGE_JOBS)
def test_parsing_codegen_stays_below_jit_method_size_limit(
    spark, awkward_dir, configure, plan_of, job
):
    configure({"spark.sql.adaptive.enabled": False})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(job(spark, awkward_dir), "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_scans_use_column_pruning_and_filter_pushdown(spark, awkward_dir, plan_of):
    avg_plan = plan_of(
        reports.avg_temperature_by_device(spark, awkward_dir), "formatted"
    )
    assert "ReadSchema: struct<device_id:string,temperature:double>" in avg_plan
    assert "partial_avg" in avg_plan
    assert "ReadSchema: struct<>" in plan_of(reports.count_readings(spark, awkward_dir))
    drift_plan = plan_of(reports.device_drift(spark, awkward_dir), "formatted")
    assert "GreaterThanOrEqual(temperature,15.0)" in drift_plan


@pytest.mark.parametrize("operator", WINDOW_OPERATORS)
def test_windows_over_unsliced_devices_shuffle_once(spark, plan_of, operator):
    result_df = operator(materialize(make_skewed_readings(spark, "id")))
    result_df.collect()
    final_plan, _ = plan_of(result_df).split("== Initial Plan ==")
    assert final_plan.count("Exchange") == 1


def test_time_range_filter_covers_all_sparse_dates(spark):
    readings_df = make_df(
        spark, [("a", at(days=n**2, hours=n), None, None, None) for n in range(100)]
    )
    assert (
        readings_df.where(selection.build_time_range_filter(readings_df)).count() == 100
    )


@pytest.mark.parametrize(
    "rows, slice_rows", [(60_000, 1), (3_000_000, slicing.MIN_SLICE_ROWS)]
)
def test_hot_key_is_split_into_balanced_ordered_slices(
    spark, monkeypatch, rows, slice_rows
):
    monkeypatch.setattr(slicing, "MIN_SLICE_ROWS", slice_rows)
    readings_df = make_skewed_readings(spark, "id", rows)
    groups = OrderedGroups.of(readings_df, ["device_id"], ["event_ts"])
    slices = (
        groups.sliced(readings_df)
        .where(isnotnull(SLICE_COLUMN))
        .groupBy("device_id", SLICE_COLUMN)
        .agg(count("*").alias("size"), F.min("event_ts"), F.max("event_ts"))
        .orderBy(SLICE_COLUMN)
        .collect()
    )
    assert not groups.crowded
    assert {row.device_id for row in slices} == {"flood"}
    assert max(row.size for row in slices) < readings_df.count() / 10
    bounds = [event_ts for row in slices for event_ts in row[-2:]]
    assert bounds == sorted(bounds)


def test_results_are_unchanged_with_thousands_of_slices(
    spark, tiny_slices, monkeypatch
):
    readings_df = make_skewed_readings(spark, "id * 7919 % 60000")
    expected = quality.counter_restarts(readings_df).collect()
    monkeypatch.setattr(slicing, "SLICES_PER_TASK", slicing.MAX_SLICES)
    assert (
        len(OrderedGroups.of(readings_df, ["device_id"], ["event_ts"]).slicing.levels)
        > 10
    )
    assert_same_rows(quality.counter_restarts(readings_df), expected)


def test_hot_key_with_single_timestamp_is_aggregated_before_shuffle(
    spark, tiny_slices, plan_of
):
    plan = plan_of(series.rolling_temperature(make_skewed_readings(spark, "0")))
    assert "partial_max(temperature" in plan


def test_aqe_splits_skewed_partition_in_join_with_aggregate(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        }
    )
    readings_df = make_skewed_readings(spark, "id")
    joined_df = null_safe_join(
        readings_df, readings_df.groupBy("device_id").count(), ["device_id"]
    )
    assert len(joined_df.collect()) == readings_df.count()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "words, most_passing", [(1, 50_000), (100, 6_000), (10_000, 1_010)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, words, most_passing):
    df = spark.range(50_000).selectExpr(
        "nullif(string(id % 3), '0') AS device_id", "id"
    )
    filtered_df = apply_bloom_filter(
        df, df.where("id < 1000"), ["device_id", "id"], words
    )
    assert filtered_df.where("id < 1000").count() == 1_000
    assert filtered_df.count() <= most_passing


def test_sampling_filters_rows_at_scan_before_shuffle_join(spark, configure, plan_of):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    readings_df = make_skewed_readings(spark, "id").withColumn("humidity", lit(50.0))
    sample_df = sample_per_device(readings_df)
    plan_above_scan = plan_of(sample_df).split("Range (")[0]
    assert plan_above_scan.rindex("Exchange") < plan_above_scan.rindex(
        "BroadcastHashJoin"
    )
    assert sample_df.count() == 201 * 20
