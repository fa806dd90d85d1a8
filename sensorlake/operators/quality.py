"""Data quality checks on stored readings, for issues that ingestion doesn't reject."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from sensorlake.functions.measures import (
    is_false_or_null,
    finite_or_null,
    humidity_in_range,
    is_finite,
    temperature_in_range,
)
from sensorlake.operators.ordered import (
    SLICE_COLUMN,
    OrderedGroups,
    previous,
    assign_run_number,
)
from sensorlake.operators.timeline import Timeline
from sensorlake.schema import READING_KEY, READING
from sensorlake.sources.day_table import DayTable

SUSPECT_READING_SCHEMA = {**READING, "failed": "string"}

_DEVICE_ID_PATTERN = r"\Asensor_[0-9]++\z"
# Defaults that ingestion stores in place of invalid values, by column type.
_INGEST_DEFAULTS = {"string": ["null", ""], "double": [0.0], "bigint": [0]}


def profile_columns(readings: DataFrame) -> DataFrame:
    """Return one row per column with its null, distinct, default and non-finite value counts.

    Each column is scanned and grouped separately. In total this reads the table once, whereas
    several `count(DISTINCT)` calls in one aggregation would replicate every row.
    """
    return reduce(
        DataFrame.unionByName, (_profile_column(readings, name) for name in READING)
    )


def with_failed_rules(readings: DataFrame) -> DataFrame:
    """Add `failed`: a comma-separated list of the columns that fail validation, or '' if none."""
    rules = {
        "device_id": col("device_id").rlike(_DEVICE_ID_PATTERN),
        "event_ts": isnotnull("event_ts"),
        "temperature": temperature_in_range(),
        "humidity": humidity_in_range(),
        "record_id": col("record_id") >= 0,
    }
    failures = (when(is_false_or_null(rule), name) for name, rule in rules.items())
    return readings.withColumn("failed", concat_ws(",", *failures))


def split_by_validity(
    readings: DataFrame, clean_table: DayTable, suspect_table: DayTable
) -> None:
    """Overwrite `clean_table` with the valid readings and `suspect_table` with the rest."""
    validated = with_failed_rules(readings)
    clean_table.overwrite(validated.where("failed = ''"))
    suspect_table.overwrite(validated.where("failed != ''"))


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find reading keys with conflicting measures, with the `variants` count and value ranges.

    Deduplication keeps every variant, so each conflict must be resolved by a correction.
    """
    ranges = [
        (F.max(finite_or_null(name)) - F.min(finite_or_null(name))).alias(
            f"{name}_range"
        )
        for name in ("temperature", "humidity")
    ]
    return (
        readings.dropna(subset=list(READING_KEY))
        .groupBy(*READING)
        .agg(count("*").alias("copies"))
        .groupBy(*READING_KEY)
        .agg(F.sum("copies").alias("readings"), count("*").alias("variants"), *ranges)
        .where("variants > 1")
    )


def counter_restarts(readings: DataFrame) -> DataFrame:
    """Find readings where a device's `record_id` decreases, each with the previous reading."""
    reading_keys = readings.select(*READING_KEY).dropna()
    groups = OrderedGroups.of(reading_keys, ["device_id"], ["event_ts", "record_id"])
    if groups.crowded:
        reading_keys = reading_keys.distinct()
    return (
        groups.with_running(reading_keys, previous=previous(struct(*groups.order)))
        .where("record_id < previous.record_id")
        .selectExpr(
            *READING_KEY,
            "previous.event_ts AS previous_ts",
            "previous.record_id AS previous_record_id",
        )
    )


def stuck_runs(readings: DataFrame, min_points: int = 5) -> DataFrame:
    """Find runs of at least `min_points` consecutive points with an identical temperature.

    Runs are detected within each slice of a device's history. Only a slice's first and last run
    can continue into adjacent slices, so only those are shuffled together and merged.
    """
    timeline = Timeline(readings)
    temperature = col("temperature")
    slice_window = timeline.groups.in_slice()
    at_boundary = isnotnull(SLICE_COLUMN) & (isnull("previous") | isnull("next"))
    is_repeat = temperature == col("previous")
    runs = (
        timeline.points()
        .withColumn("previous", lag(temperature).over(slice_window))
        .withColumn("next", lead(temperature).over(slice_window))
        .where(
            is_repeat
            | (temperature == col("next"))
            | at_boundary
            | lit(min_points <= 1)
        )
        .withColumn("run", assign_run_number(is_repeat, slice_window))
        .groupBy("device_id", SLICE_COLUMN, "run")
        .agg(
            F.min("event_ts").alias("start_ts"),
            F.max("event_ts").alias("end_ts"),
            F.max(temperature).alias("temperature"),
            count("*").alias("points"),
            bool_or(isnull("previous")).alias("opens_slice"),
            bool_or(at_boundary).alias("at_cut"),
        )
    )
    has_min_points = col("points") >= min_points
    if timeline.groups.slicing:
        runs = _merge_runs_across_slices(runs.where(has_min_points | col("at_cut")))
    return runs.where(has_min_points).select(
        "device_id", "start_ts", "end_ts", "temperature", "points"
    )


def _merge_runs_across_slices(runs: DataFrame) -> DataFrame:
    """Merge each slice's first run with the previous run if their temperatures are equal."""
    temperature = col("temperature")
    window = Window.partitionBy("device_id", "stands_alone").orderBy("start_ts")
    continues_run = col("opens_slice") & (temperature == lag(temperature).over(window))
    return (
        runs.withColumn("stands_alone", when(~col("at_cut"), col("start_ts")))
        .withColumn("run", assign_run_number(continues_run, window))
        .groupBy("device_id", "stands_alone", "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.max(temperature).alias("temperature"),
            F.sum("points").alias("points"),
        )
    )


def _profile_column(readings: DataFrame, name: str) -> DataFrame:
    def count_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count"))))

    value, data_type = col(name), READING[name]
    is_default = value.isin(_INGEST_DEFAULTS.get(data_type, []))
    is_non_finite = ~is_finite(name) if data_type == "double" else lit(False)
    return (
        readings.groupBy(name)
        .count()
        .agg(
            lit(name).alias("column_name"),
            count_where(lit(True)).alias("row_count"),
            count_where(value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            count_where(is_default).alias("default_count"),
            count_where(is_non_finite).alias("non_finite_count"),
        )
    )
