"""Input datasets, each stored as `<name>.parquet` in the data directory."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sensorlake import schema
from sensorlake.sources.topics import ParquetLog


@dataclass(frozen=True)
class Dataset:
    """A named input dataset with an explicit schema."""

    name: str
    columns: schema.Schema

    def only(self, *names: str) -> Self:
        """Select a subset of columns. Spark doesn't push column pruning through `foreachBatch`."""
        return replace(self, columns={name: self.columns[name] for name in names})

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a batch DataFrame."""
        return self.log(data_dir).read(spark)

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset as a stream. A large backlog is split into multiple micro-batches."""
        return self.log(data_dir).stream(spark)

    def log(self, data_dir: str) -> ParquetLog:
        """Return the dataset as a topic for ingestion."""
        return ParquetLog(f"{data_dir}/{self.name}.parquet", self.columns)


READINGS = Dataset("sensor_readings", schema.READING)
MESSAGES = Dataset("sensor_messages", schema.MESSAGE)
SAMPLES = Dataset("sensor_samples", schema.SAMPLE)
ARCHIVES = Dataset("message_archives", schema.ARCHIVE)
CORRECTIONS = Dataset("reading_corrections", schema.CORRECTION)
FAULT_REPORTS = Dataset("fault_reports", schema.FAULT_REPORT)
