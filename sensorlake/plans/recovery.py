"""Jobs that verify ingest recovery from stops and failures on a cluster's own storage."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from sensorlake.functions.clock import event_day
from sensorlake.plans.workspace import Workspace
from sensorlake.schema import READING
from sensorlake.sources.checkpoints import BatchId
from sensorlake.sources.datasets import MESSAGES, READINGS
from sensorlake.sources.day_table import DayTable
from sensorlake.streaming.ingest import start_ingest

_INJECTED_FAILURE_MESSAGE = "planned failure between write and commit"


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest half of the log and stop, resume for the rest, then resume again with no new data.

    All three runs share a checkpoint, as they would across a redeployment. The final table must
    match the output of `ingest_readings`.
    """
    workspace = Workspace(spark)
    table = workspace.table()
    for log in workspace.deliver(MESSAGES.read(spark, data_dir), "log_offset"):
        start_ingest(log, table, workspace.checkpoint()).awaitTermination()
    start_ingest(log, table, workspace.checkpoint()).awaitTermination()
    return table.read()


def ingest_recover_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash the ingest before its second commit, restart it and summarize the table by device.

    The crash occurs after the batch's files are written. The job fails if readers can see them.
    """
    workspace = Workspace(spark)
    table = workspace.day_table()
    checkpoint = workspace.checkpoint()
    log_chunks = workspace.deliver(MESSAGES.read(spark, data_dir), "log_offset")
    start_ingest(next(log_chunks), table, checkpoint).awaitTermination()

    log = next(log_chunks)
    committed_count = spark.table(table.name).count()
    try:
        failing_table = _FaultInjectingTable(spark, workspace.namespace, "readings")
        start_ingest(log, failing_table, checkpoint).awaitTermination()
    except StreamingQueryException as exc:
        if _INJECTED_FAILURE_MESSAGE not in str(exc):
            raise
    if spark.table(table.name).count() != committed_count:
        raise RuntimeError(
            f"readers of {table.name} see rows that were never committed"
        )

    start_ingest(log, table, checkpoint).awaitTermination()
    return (
        table.read()
        .groupBy("device_id")
        .agg(
            count("*").alias("readings"),
            F.min("event_ts").alias("first_ts"),
            F.max("event_ts").alias("last_ts"),
        )
    )


def ingest_replay_from_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log, replay it with a new checkpoint and count the copies of each reading.

    A replay appends every reading again, so all counts are doubled. Use `deduplicate_table` or a
    backup to recover from this, or `merge_new_readings` to avoid it.
    """
    workspace = Workspace(spark)
    table = workspace.day_table()
    for checkpoint_name in ("launch", "replay"):
        log = MESSAGES.stream(spark, data_dir)
        start_ingest(
            log, table, workspace.checkpoint(checkpoint_name)
        ).awaitTermination()
    return table.read().groupBy(*READING).agg(count("*").alias("copies"))


def ingest_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the log to the stored readings, newest chunk first, and count the rows per day.

    The ingest has no watermark, so late readings are never dropped: `rows_after` exceeds
    `rows_before` for every day that received one.
    """
    workspace = Workspace(spark)
    table = workspace.table_holding(READINGS.read(spark, data_dir))
    before_df = table.scan().withColumn("before", lit(True))
    messages = MESSAGES.read(spark, data_dir)
    for log in workspace.deliver(messages, "logged_at", portions=3, newest_first=True):
        start_ingest(log, table, workspace.checkpoint()).awaitTermination()
    combined_df = before_df.drop("day").union(
        table.read().withColumn("before", lit(False))
    )
    return combined_df.groupBy(event_day()).agg(
        count_if("before").alias("rows_before"),
        count_if(~col("before")).alias("rows_after"),
    )


class _FaultInjectingTable(DayTable):
    """Ingest sink that simulates a crash between writing a batch's files and committing them."""

    def publish(self, batch: BatchId) -> None:
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
