"""Streaming temperature alerts: anomalies against per-device baselines, and heat episodes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    raise_error,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.measures import is_finite, temperature_in_range
from sensorlake.operators.joins import null_safe_join
from sensorlake.operators.ordered import OrderedGroups, highest
from sensorlake.operators.parsing import parse_valid_readings
from sensorlake.schema import conform_to_schema
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.scratch import cached

BASELINE = {"device_id": "string", "mean": "double", "deviation": "double"}
BASELINE_ALERT = {
    "log_offset": "bigint",
    "device_id": "string",
    "event_ts": "timestamp_ntz",
    "temperature": "double",
    "z_score": "double",
}
HEAT_EVENT = {
    "device_id": "string",
    "log_offset": "bigint",
    "event_ts": "timestamp_ntz",
    "temperature": "double",
    "readings": "bigint",
}

# Up to this many device IDs are pushed down to the baseline scan as an IN filter, to skip files.
_MAX_DEVICES_IN_FILTER = 1_000


def baselines(history: DataFrame, min_readings: int = 30) -> DataFrame:
    """Compute the mean and standard deviation of each device's in-range temperatures.

    Devices with fewer than `min_readings` such values, or with zero variance, are excluded.
    """
    has_min_readings = count("*") >= min_readings
    has_variance = F.min("temperature") < F.max("temperature")
    return (
        history.where(isnotnull("device_id") & temperature_in_range())
        .groupBy("device_id")
        .agg(
            avg("temperature").alias("mean"),
            when(has_min_readings & has_variance, stddev_samp("temperature")).alias(
                "deviation"
            ),
        )
        .where("deviation IS NOT NULL")
    )


def start_baseline_alerts(
    readings: DataFrame,
    baselines_table: DayTable,
    alerts_table: DayTable,
    checkpoint: Checkpoint,
    threshold: float = 3.0,
) -> StreamingQuery:
    """Start appending readings whose absolute z-score for their device exceeds `threshold`.

    Precomputed `baselines` are read from a table, ideally sorted by device, and filtered to the
    batch's devices before the join. This avoids re-aggregating history or shuffling all baselines.
    """
    z_score = try_divide(col("temperature") - col("mean"), "deviation")

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df):
            devices_df = batch_df.select("device_id").distinct()
            device_ids = [
                device_id
                for (device_id,) in devices_df.take(_MAX_DEVICES_IN_FILTER + 1)
            ]
            if len(device_ids) <= _MAX_DEVICES_IN_FILTER:
                baselines_df = baselines_table.scan().where(
                    col("device_id").isin(device_ids)
                )
            else:
                baselines_df = baselines_table.scan().join(
                    devices_df, "device_id", "left_semi"
                )
            scored_df = null_safe_join(
                batch_df, baselines_df, ["device_id"]
            ).withColumn("z_score", z_score)
            alerts_table.append(scored_df.where(F.abs("z_score") > threshold), batch_id)

    input_cols = [name for name in BASELINE_ALERT if name != "z_score"]
    return checkpoint.for_each_batch(
        readings.where(is_finite("temperature")).select(input_cols), process_batch
    )


@dataclass(frozen=True)
class HeatAlarm:
    """An alarm with hysteresis: episodes open above `open_above` and close below `close_below`.

    `table` stores `HEAT_EVENT` rows. Each batch appends only events that raise or clear the alarm,
    or that may continue an episode from an earlier batch. Batches never read stored rows.
    """

    table: DayTable
    open_above: float = 30.0
    close_below: float = 28.0

    def add(self, messages: DataFrame, batch_id: BatchId) -> None:
        """Append the heat events for one offset range. Fails if the messages have no offsets."""
        offset = coalesce(
            "log_offset", raise_error("heat episodes need a topic with offsets")
        )
        valid_df = parse_valid_readings(messages).where(is_finite("temperature"))
        events = conform_to_schema(
            valid_df.withColumns({"log_offset": offset, "readings": lit(1)}), HEAT_EVENT
        )
        with cached(events):
            may_affect_episode = col("was_open") | isnull("last_cool")
            relevant_df = self._latched(events).where(may_affect_episode)
            merged_df = relevant_df.groupBy(
                "device_id", "last_cool", "was_open", "cool"
            ).agg(
                F.min("log_offset").alias("log_offset"),
                min_by("event_ts", "log_offset").alias("event_ts"),
                F.max("temperature").alias("temperature"),
                F.sum("readings").alias("readings"),
            )
            self.table.append(merged_df, batch_id)

    def episodes(self) -> DataFrame:
        """Return one row per episode, with a null `closed_ts` if it is still open."""
        is_cool = col("cool")
        return (
            self._latched(self.table.read())
            .where("was_open")
            .groupBy("device_id", "last_cool")
            .agg(
                F.min("log_offset").alias("open_offset"),
                min_by("event_ts", "log_offset").alias("opened_ts"),
                F.max(when(is_cool, col("event_ts"))).alias("closed_ts"),
                F.sum(when(~is_cool, col("readings"))).alias("readings"),
                F.max("temperature").alias("peak_temperature"),
            )
            .drop("last_cool")
        )

    def _latched(self, events: DataFrame) -> DataFrame:
        """Add the flags `cool` and `was_open` (the event opened the alarm, or it was already open).

        The alarm state needs no sequential pass: it is open if and only if the last hot reading is
        more recent than `last_cool`, which also serves as the episode key.
        """
        offset, temperature, last_hot = map(
            col, ("log_offset", "temperature", "last_hot")
        )
        is_hot = temperature > self.open_above
        is_cool = temperature < self.close_below
        running_df = OrderedGroups.of(
            events, ["device_id"], ["log_offset"]
        ).with_running(
            events,
            last_hot=highest(when(is_hot, offset)),
            last_cool=highest(when(is_cool, offset)),
        )
        was_open = is_hot | (last_hot == greatest(last_hot, "last_cool")).eqNullSafe(
            True
        )
        return running_df.withColumns({"cool": is_cool, "was_open": was_open})
