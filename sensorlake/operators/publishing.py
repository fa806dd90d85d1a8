"""Convert samples, stored readings and archives to one `message` string per row for publishing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, split, zeroifnull

from sensorlake.functions import formatting
from sensorlake.functions.measures import is_finite
from sensorlake.operators.ordered import OrderedGroups, total
from sensorlake.schema import READING


def samples_to_readings(samples: DataFrame) -> DataFrame:
    """Convert samples with finite temperature and humidity to the readings that producers send.

    Each producer run numbers its readings from 0 in time order, across all its devices.
    """
    valid_samples = samples.where(is_finite("temperature") & is_finite("humidity"))
    runs = OrderedGroups.of(valid_samples, ["run_id"], ["sampled_at", "sample_id"])
    return runs.with_running(valid_samples, sent_before=total(lit(1))).select(
        concat(lit("sensor_"), col("sensor_no").cast("string")).alias("device_id"),
        col("sampled_at").alias("event_ts"),
        formatting.round_to_hundredths(col("temperature")).alias("temperature"),
        formatting.round_to_hundredths(col("humidity")).alias("humidity"),
        zeroifnull("sent_before").alias("record_id"),
    )


def samples_to_messages(samples: DataFrame) -> DataFrame:
    """Serialize samples as producer messages."""
    return samples_to_readings(samples).select(
        formatting.format_producer_message().alias("message")
    )


def readings_to_messages(readings: DataFrame) -> DataFrame:
    """Serialize readings losslessly for re-ingestion, skipping those with a null field."""
    complete = readings.where(" AND ".join(f"{name} IS NOT NULL" for name in READING))
    return complete.select(formatting.format_lossless_message().alias("message"))


def get_latest_archive_lines(archives: DataFrame) -> DataFrame:
    """Return the lines of each archive file's latest upload, as earlier ones may be truncated.

    A line that starts with a byte order mark is not a valid message. It is dropped here because a
    text reader would strip the mark only if the line happened to be the first in a file.
    """
    latest_uploads = archives.groupBy("file_name").agg(
        F.max("archive_id").alias("archive_id")
    )
    return (
        archives.join(latest_uploads, "archive_id", "left_semi")
        .select(explode(split("file_text", r"[\r\n]+")).alias("message"))
        .where(~col("message").startswith("\N{BYTE ORDER MARK}"))
    )
