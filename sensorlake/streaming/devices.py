"""Tables with one current row per device."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.summaries import average_by_device
from sensorlake.schema import READING
from sensorlake.sources.checkpoints import Checkpoint
from sensorlake.sources.day_table import DayTable
from sensorlake.streaming.folding import IncrementalAggregation, weighted_mean_sql

BUSY_DEVICE = {
    "device_id": "string",
    "approx_readings": "bigint",
    "total_readings": "bigint",
}

# A frequent-items sketch tracking k items over n rows has a count error below this factor * n / k.
_SKETCH_ERROR_FACTOR = 3.5


def running_averages() -> IncrementalAggregation:
    """Build an incremental `average_by_device`. Assumes accepted readings have a temperature."""
    schema = {"device_id": "string", "readings": "bigint", "avg_temperature": "double"}
    combine_sql = f"""
        SELECT device_id, sum(readings) AS readings, {weighted_mean_sql("avg_temperature", "readings")}
        FROM {{parts}} GROUP BY device_id"""
    return IncrementalAggregation(schema, None, average_by_device, combine_sql)


def start_busiest_devices(
    readings: DataFrame,
    table: DayTable,
    checkpoint: Checkpoint,
    min_share: float = 0.0025,
    tolerance: float = 0.0005,
) -> StreamingQuery:
    """Start tracking heavy hitters: devices that send at least `min_share` of all readings.

    The state is a single frequent-items sketch whose size depends only on `tolerance`. It never
    undercounts, and overcounts by at most `tolerance` of all readings, so devices within that
    margin below `min_share` may appear as false positives.
    """
    top_k = int(1 / (min_share - tolerance)) + 1
    max_items_tracked = max(top_k, int(_SKETCH_ERROR_FACTOR / tolerance))
    busiest_df = (
        readings.where("device_id IS NOT NULL")
        .selectExpr(
            f"approx_top_k(device_id, {top_k}, {max_items_tracked}) AS top",
            "count(*) AS total_readings",
        )
        .select(inline("top").alias("device_id", "approx_readings"), "total_readings")
        .where(col("approx_readings") / col("total_readings") >= min_share)
    )
    return checkpoint.for_each_batch(
        busiest_df, lambda df, _: table.overwrite(df), "complete"
    )


def latest_readings() -> IncrementalAggregation:
    """Track each device's latest reading by event time, breaking ties by highest log offset."""
    schema = {**READING, "log_offset": "bigint"}
    latest_sql = """
        SELECT device_id, latest.event_ts, latest.temperature, latest.humidity, latest.record_id,
            latest.log_offset
        FROM (
            SELECT device_id,
                max((event_ts, log_offset, temperature, humidity, record_id)) AS latest
            FROM {parts} GROUP BY device_id)"""
    return IncrementalAggregation(
        schema, None, lambda df: df.sparkSession.sql(latest_sql, parts=df), latest_sql
    )
