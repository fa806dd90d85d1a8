"""Summary reports on the stored readings. All use partial aggregation before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    floor,
    get,
    greatest,
    grouping_id,
    inline,
    least,
    lit,
    row_number,
    struct,
)

from sensorlake.functions.clock import event_day
from sensorlake.functions.measures import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE,
    earliest_peak,
    finite_or_null,
    is_finite,
    weighted_mean,
)
from sensorlake.operators.selection import filter_finite_temperature

DAILY_ROLLUP = {
    "grain": "string",
    "device_id": "string",
    "event_day": "date",
    "readings": "bigint",
    "avg_temperature": "double",
    "min_temperature": "double",
    "max_temperature": "double",
    "avg_humidity": "double",
}


def count_readings(readings: DataFrame) -> DataFrame:
    """Return a single row with the number of `readings`."""
    return readings.agg(count("*").alias("readings"))


def average_by_device(readings: DataFrame) -> DataFrame:
    """Return the row count and mean temperature per device, including duplicates, zeros and NaN."""
    return readings.groupBy("device_id").agg(
        count("*").alias("readings"), avg("temperature").alias("avg_temperature")
    )


def daily_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate by device and day, with per-device and per-day subtotals and a grand total.

    Totals are derived from the daily rows, so the readings are aggregated once, not four times.
    """
    temperature = finite_or_null("temperature")
    humidity = finite_or_null("humidity")
    daily_stats = readings.groupBy("device_id", event_day()).agg(
        count("*").alias("readings"),
        count(temperature).alias("temperatures"),
        avg(temperature).alias("avg_temperature"),
        F.min(temperature).alias("min_temperature"),
        F.max(temperature).alias("max_temperature"),
        count(humidity).alias("humidities"),
        avg(humidity).alias("avg_humidity"),
    )
    # A cube over empty input has no grand total, so add a zero-count placeholder row.
    placeholder_df = readings.sparkSession.sql("SELECT 0L AS readings")
    grains = lit(["device_day", "device", "day", "all"])
    return (
        daily_stats.unionByName(placeholder_df, allowMissingColumns=True)
        .cube("device_id", "event_day")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("readings").alias("readings"),
            weighted_mean("avg_temperature", "temperatures"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            weighted_mean("avg_humidity", "humidities"),
        )
        .select(*DAILY_ROLLUP)
        .where("readings > 0 OR grain = 'all'")
    )


def hottest_devices_per_day(readings: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top devices by peak temperature, breaking ties by earliest peak, then id.

    Spark applies the limit in each task before the shuffle, so no task ranks an entire day.
    """
    peak = earliest_peak()
    daily_peaks = (
        filter_finite_temperature(readings)
        .groupBy(event_day(), "device_id")
        .agg(peak.temperature.alias("peak_temperature"), peak.event_ts.alias("peak_ts"))
    )
    rank_window = Window.partitionBy("event_day").orderBy(
        desc("peak_temperature"), "peak_ts", "device_id"
    )
    return (
        daily_peaks.withColumn("place", row_number().over(rank_window))
        .where(col("place") <= places)
        .select("event_day", "place", "device_id", "peak_temperature", "peak_ts")
    )


def climate_histogram(
    readings: DataFrame, temperature_step: int = 1, humidity_step: int = 5
) -> DataFrame:
    """Return the count and share of readings per 2D bin, including underflow and overflow bins."""
    bin_counts = (
        readings.where(is_finite("temperature") & is_finite("humidity"))
        .groupBy(
            _bin_index("temperature", TEMPERATURE_RANGE, temperature_step).alias(
                "temperature_bin"
            ),
            _bin_index("humidity", HUMIDITY_RANGE, humidity_step).alias("humidity_bin"),
        )
        .agg(count("*").alias("readings"))
    )
    # The collected list is bounded by the number of bins (22 x 42), regardless of table size.
    return (
        bin_counts.agg(
            collect_list(struct("*")).alias("cells"), F.sum("readings").alias("total")
        )
        .select(inline("cells"), "total")
        .withColumn("share", col("readings") / col("total"))
        .drop("total")
    )


def _bin_index(col_name: str, bounds: tuple[float, float], step: int) -> Column:
    """Return the zero-based bin index, clamped between -1 and the upper bound's bin."""
    low, high = bounds
    floored = floor(least(greatest(col(col_name), lit(low - step)), lit(high)))
    return floor((floored - low) / step).cast("int")
