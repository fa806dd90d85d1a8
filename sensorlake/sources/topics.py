"""Message topics. Each streams `schema.MESSAGE` rows, starting from the earliest message."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from sensorlake.functions.clock import to_utc_timestamp_ntz
from sensorlake.schema import MESSAGE, Schema, conform_to_schema, to_ddl
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.files import Folder

# Lower bound for batch sizing, since an autoscaling cluster has few cores when a stream starts.
_MIN_CORES = 256
# About 1 GiB of typical messages.
_MESSAGES_PER_CORE = 8_000_000
# More partitions than a Kafka cluster supports, while leaving 8 trillion offsets per partition.
_MAX_PARTITIONS = 1 << 20


class Topic(Protocol):
    """The message source interface used by ingestion jobs."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""


def create_rate_limited_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that splits a file backlog into batches, so a failure costs only minutes.

    Each batch is capped at 1 GiB per core. Smaller batches would only add commit overhead.
    """
    return spark.readStream.option(
        "maxBytesPerTrigger", _get_core_count(spark) * 1024**3
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with `schema.POSITION` columns and UTC arrival times.

    `log_offset` is unique across the topic and preserves order within each partition. It is derived
    only from the partition and offset, so partitions can be added at any time.
    """
    return records.select(
        (col("offset") * _MAX_PARTITIONS + col("partition")).alias("log_offset"),
        to_utc_timestamp_ntz(col("timestamp")).alias("logged_at"),
        col("value").alias("payload"),
        col("partition").alias("partition_id"),
        col("offset").alias("partition_offset"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of keyless messages. Requires Spark's Kafka connector on the classpath.

    `options` are passed through to the connector: credentials (`kafka.sasl.jaas.config`),
    `maxOffsetsPerTrigger`, `groupIdPrefix` and so on.
    """

    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream each partition from its earliest offset, in bounded batches across all cores."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            "maxOffsetsPerTrigger": str(_get_core_count(spark) * _MESSAGES_PER_CORE),
            **self.options,
        }
        return kafka_records_to_messages(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish the `message` column and wait for broker acks. Retries can produce duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        messages.selectExpr("message AS value").write.format("kafka").options(
            **options
        ).save()


@dataclass(frozen=True)
class LineFolder:
    """A directory of JSON Lines files. Arrival time is the file's mtime, and offsets are null."""

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new files, processing each once."""
        Folder(spark, self.path).create()
        return self._messages_of(
            create_rate_limited_reader(spark).text(self.path, recursiveFileLookup=True)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch."""
        return self._messages_of(spark.read.text(self.path, recursiveFileLookup=True))

    def publish(self, messages: DataFrame) -> None:
        """Append the `message` column as new text files. Blocks until the write completes."""
        messages.select("message").write.mode("append").text(self.path)

    @staticmethod
    def _messages_of(lines: DataFrame) -> DataFrame:
        arrival_ts = to_utc_timestamp_ntz(col("_metadata.file_modification_time"))
        columns = {
            "log_offset": lit(None),
            "logged_at": arrival_ts,
            "payload": col("value"),
        }
        return conform_to_schema(lines.withColumns(columns), MESSAGE)


@dataclass(frozen=True)
class ParquetLog:
    """A log stored as a Parquet file or an append-only directory, streamed oldest file first.

    Jobs that rely on `log_offset` order require the files to arrive in that order.
    """

    path: str
    schema: Schema = field(default_factory=lambda: MESSAGE)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new files, processing each once."""
        return self._load(create_rate_limited_reader(spark))

    def for_each_range(
        self,
        spark: SparkSession,
        checkpoint: Checkpoint,
        handler: Callable[[DataFrame, BatchId], object],
        messages_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start a query that calls `handler` on batches in ascending `log_offset` order.

        File modification times in a backlog don't reflect offset order, so it is split into
        equal-width offset ranges instead. After a failure, all ranges are replayed with the same
        batch IDs, and the target table skips those already written. To keep the ranges stable, the
        initial batch size is stored in the checkpoint and reused.
        """
        requested_size = (
            messages_per_batch or _get_core_count(spark) * _MESSAGES_PER_CORE
        )
        batch_size = int(
            Folder(spark, checkpoint.path).write_once(
                "batches/size", str(requested_size)
            )
        )

        def process_offset_ranges(backlog_df: DataFrame, batch_id: BatchId) -> None:
            agg_exprs = F.min("log_offset"), F.max("log_offset"), count("*")
            if not (
                file_stats := backlog_df.groupBy("file_path").agg(*agg_exprs).collect()
            ):
                return
            paths, min_offsets, max_offsets, counts = zip(*file_stats)
            messages = spark.read.schema(to_ddl(self.schema)).parquet(
                *map(unquote, paths)
            )
            width = (max(max_offsets) - min(min_offsets)) // math.ceil(
                sum(counts) / batch_size
            ) + 1
            for index, start in enumerate(
                range(min(min_offsets), max(max_offsets) + 1, width)
            ):
                in_range = col("log_offset").between(
                    start, min(start + width - 1, max(max_offsets))
                )
                handler(
                    messages.where(in_range),
                    BatchId(f"{batch_id.writer}-{index}", batch_id.number),
                )

        file_offsets_df = self._load(spark.readStream).select(
            "_metadata.file_path", "log_offset"
        )
        return checkpoint.for_each_batch(file_offsets_df, process_offset_ranges)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available rows as a batch."""
        return spark.read.schema(to_ddl(self.schema)).parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Blocks until the write completes."""
        conform_to_schema(df, self.schema).write.mode("append").parquet(self.path)

    def _load(self, reader: DataStreamReader) -> DataFrame:
        return reader.schema(to_ddl(self.schema)).parquet(
            self.path, recursiveFileLookup=True
        )


def _get_core_count(spark: SparkSession) -> int:
    return max(_MIN_CORES, spark.sparkContext.defaultParallelism)
