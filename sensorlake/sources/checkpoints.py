"""Streaming checkpoint and trigger settings, and batch ids for idempotent writes."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sensorlake.sources.files import Folder

_WRITER_FILE = "writer/id"


class BatchId(NamedTuple):
    """A writer id and monotonically increasing batch number, used to skip replayed writes."""

    writer: str
    number: int


@dataclass(frozen=True)
class Checkpoint:
    """The checkpoint location and trigger settings of a streaming job.

    Reusing `path` resumes the job, and a new path starts it from the earliest message.
    With `until_caught_up`, the job processes the data available at startup and then stops.
    """

    path: str
    interval: str = "5 seconds"
    until_caught_up: bool = False

    def beside(self, name: str) -> Self:
        """Return a separate checkpoint in a sibling directory with the same trigger settings."""
        return replace(self, path=f"{self.path.rstrip('/')}-{name}")

    def writer_id(self, spark: SparkSession) -> str:
        """Get or create a writer id that persists for the lifetime of the checkpoint."""
        return Folder(spark, self.path).write_once(_WRITER_FILE, uuid.uuid4().hex)

    def applied_to(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the writer with this checkpoint location and trigger."""
        writer = writer.option("checkpointLocation", self.path)
        if self.until_caught_up:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, BatchId], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `handler` for each micro-batch.

        After a failure, the last batch may be replayed with the same id.
        """
        writer_id = self.writer_id(stream.sparkSession)

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            handler(batch_df, BatchId(writer_id, batch_number))

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return self.applied_to(writer).start()
