"""Per-device time series of *points*: distinct timestamps, each with its max finite temperature.

Analyses based on points are unaffected by duplicate or replayed readings.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from sensorlake.operators.ordered import OrderedGroups, lead_value
from sensorlake.operators.selection import filter_finite_temperature


class Timeline:
    """Time-ordered points for all devices. The constructor samples the readings.

    Timestamps are deduplicated within the window that the analysis already needs. They are only
    pre-aggregated if the sample shows heavy duplication, since that costs a second shuffle.
    """

    def __init__(self, readings: DataFrame):
        valid_df = filter_finite_temperature(readings).select(
            "device_id", "event_ts", "temperature"
        )
        self.groups = OrderedGroups.of(valid_df, ["device_id"], ["event_ts"])
        if self.groups.crowded:
            max_temp = F.max("temperature").alias("temperature")
            valid_df = valid_df.groupBy("device_id", "event_ts").agg(max_temp)
        self._readings = valid_df

    def points(self) -> DataFrame:
        """Return `device_id`, `event_ts`, `temperature` and `slice`, sorted within each slice."""
        return self.groups.first_of_ties(self._readings, desc("temperature"))

    def segments(self) -> DataFrame:
        """Return points with `next_ts` and `next_temperature` (null for a device's last point)."""
        point = struct("event_ts", (-col("temperature")).alias("negated"))
        paired_df = self.groups.with_running(
            self.points(), self._readings, next=lead_value(point)
        )
        return paired_df.selectExpr(
            "device_id",
            "event_ts",
            "temperature",
            "next.event_ts AS next_ts",
            "-next.negated AS next_temperature",
        )
