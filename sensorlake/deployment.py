"""Deployment configuration for ingestion: the message source and table locations."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any, Self

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.parsing import parse_valid_readings
from sensorlake.schema import POSITION, READING, REJECTED_MESSAGE, Schema
from sensorlake.sources.checkpoints import Checkpoint
from sensorlake.sources.connectors import IcebergCatalog, ObjectStore
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.tables import CatalogTable, Namespace, Table
from sensorlake.sources.topics import KafkaTopic, LineFolder, ParquetLog, Topic
from sensorlake.streaming import ingest

BY_DAY_FORMAT = "by-day"

_TOPIC_TYPES = {"kafka": KafkaTopic, "lines": LineFolder, "parquet": ParquetLog}
_CONFIG_SECTIONS = {
    "namespace": Namespace,
    "checkpoint": Checkpoint,
    "iceberg": IcebergCatalog,
    "object_store": ObjectStore,
}


class DeploymentError(ValueError):
    """The configuration is incomplete or does not support the requested operation."""


@dataclass(frozen=True)
class Deployment:
    """Environment-specific configuration. The library has no hard-coded endpoints or paths.

    `table_format` is `by-day` for a `DayTable`, or else the Spark provider of a
    `CatalogTable`, such as `parquet` or `iceberg`. If `quarantine` is set, rejected messages are
    written to that table; otherwise they are only counted. If `debug_table` is set, it receives one
    line of text per reading. With `keep_positions`, rows include their topic partition and offset.
    """

    topic: Topic
    namespace: Namespace
    checkpoint: Checkpoint
    table: str = "readings"
    table_format: str = BY_DAY_FORMAT
    quarantine: str | None = None
    debug_table: str | None = None
    keep_positions: bool = False
    iceberg: IcebergCatalog | None = None
    object_store: ObjectStore | None = None

    @classmethod
    def from_file(
        cls, path: str | Path, variables: Mapping[str, str] = os.environ
    ) -> Self:
        """Load a deployment from TOML, expanding `${NAME}` in values from `variables`."""
        try:
            config = _expand_variables(tomllib.loads(Path(path).read_text()), variables)
            topic_config = config.pop("topic")
            config["topic"] = _TOPIC_TYPES[topic_config.pop("kind")](**topic_config)
            for name in config.keys() & _CONFIG_SECTIONS.keys():
                config[name] = _CONFIG_SECTIONS[name](**config[name])
            return cls(**config)
        except KeyError as error:
            raise DeploymentError(f"{path}: {error} is missing or unknown") from error
        except (OSError, TypeError, ValueError) as error:
            raise DeploymentError(f"{path}: {error}") from error

    def spark_settings(self) -> dict[str, str]:
        """Return the Spark settings needed to access the catalog and object store."""
        settings = self.object_store.settings() if self.object_store else {}
        if self.iceberg:
            settings |= self.iceberg.settings(self.namespace.catalog, self.object_store)
        return settings

    def start_ingest(self, spark: SparkSession) -> list[StreamingQuery]:
        """Create any missing tables and start or resume ingestion.

        With day-partitioned tables, one query writes both readings and quarantined messages.
        Spark's built-in sinks write one table each, so with those the quarantine uses a separate
        query and checkpoint. Debug lines always use a separate query and checkpoint.
        """
        messages = self.topic.stream(spark)
        table = self.readings_table(spark)
        quarantine_table = self.quarantine_table(spark) if self.quarantine else None
        checkpoint = self.checkpoint
        if isinstance(quarantine_table, DayTable):
            queries = [
                ingest.start_ingest_with_quarantine(
                    messages, table, quarantine_table, checkpoint
                )
            ]
        else:
            queries = [ingest.start_ingest(messages, table, checkpoint)]
        if isinstance(quarantine_table, CatalogTable):
            queries += [
                ingest.start_quarantine(
                    messages, quarantine_table, checkpoint.beside("quarantine")
                )
            ]
        if self.debug_table:
            debug_table = self.debug_lines_table(spark)
            debug_checkpoint = checkpoint.beside("debug-lines")
            queries += [
                ingest.start_debug_lines(
                    parse_valid_readings(messages), debug_table, debug_checkpoint
                )
            ]
        return queries

    def run_ingest(self, spark: SparkSession, debug: bool = False) -> None:
        """Run ingestion until it terminates. With `debug`, also print readings to the console.

        If any query fails, the others are stopped and the error is raised.
        """
        queries = self.start_ingest(spark)
        try:
            if debug:
                messages = self.topic.stream(spark)
                checkpoint = self.checkpoint.beside("debug")
                queries.append(ingest.start_debug_console(messages, checkpoint))
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def readings_table(self, spark: SparkSession) -> Table:
        """Return the readings table, creating it if needed."""
        return self.open_table(spark, self.table, self._positions | READING, "event_ts")

    def quarantine_table(self, spark: SparkSession) -> Table:
        """Return the table of rejected messages, creating it if needed."""
        if not self.quarantine:
            raise DeploymentError("the settings name no quarantine table")
        schema = self._positions | REJECTED_MESSAGE
        return self.open_table(spark, self.quarantine, schema, "logged_at")

    def debug_lines_table(self, spark: SparkSession) -> Table:
        """Return the table of debug lines, creating it if needed."""
        if not self.debug_table:
            raise DeploymentError("the settings name no table for debug lines")
        return self.open_table(spark, self.debug_table, ingest.DEBUG_LINE)

    def open_table(
        self,
        spark: SparkSession,
        name: str,
        schema: Schema,
        partition_source_col: str | None = None,
    ) -> Table:
        """Return a table in the deployment's namespace and format, creating it if needed."""
        if self.table_format == BY_DAY_FORMAT:
            return DayTable(
                spark, self.namespace, name, schema, partition_source_col
            ).create()
        return CatalogTable(
            spark, self.namespace, name, schema, self.table_format
        ).create()

    @property
    def _positions(self) -> Schema:
        return POSITION if self.keep_positions else {}


def _expand_variables(value: Any, variables: Mapping[str, str]) -> Any:
    """Substitute variables after TOML parsing, so secrets can contain quotes or any other character."""
    if isinstance(value, dict):
        return {
            key: _expand_variables(nested_value, variables)
            for key, nested_value in value.items()
        }
    return Template(value).substitute(variables) if isinstance(value, str) else value
