"""Append-only catalog tables, written through Spark's native sinks."""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit, lower, struct
from pyspark.sql.streaming import StreamingQuery

from sensorlake.schema import READING, Schema, conform_to_schema, to_ddl, quoted
from sensorlake.sources.checkpoints import Checkpoint
from sensorlake.sources.files import Folder
from sensorlake.sources.topics import create_rate_limited_reader

SESSION_CATALOG = "spark_catalog"

_SINK_LOG = "_spark_metadata"
_OWNER_FILE = "_writer/id"


class UnsafeWriteError(RuntimeError):
    """Raised when a write would silently hide rows from readers."""


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace. Each table is stored in its own directory under `location`."""

    name: str
    location: str
    catalog: str = SESSION_CATALOG

    def qualified(self, *name_parts: str) -> str:
        """Return the fully qualified SQL name of the namespace, or of a table in it."""
        return quoted(self.catalog, self.name, *name_parts)

    def location_of(self, table_name: str) -> str:
        """Return a table's storage location."""
        return f"{self.location.rstrip('/')}/{table_name}"

    def create(self, spark: SparkSession) -> None:
        """Create the namespace if it doesn't exist."""
        location = to_sql_literal(self.location)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.qualified()} LOCATION {location}"
        )

    def tables(self, spark: SparkSession) -> DataFrame:
        """List the namespace's tables in a `table_name` column, excluding temporary views."""
        tables_df = spark.sql(f"SHOW TABLES IN {self.qualified()}").where(
            "NOT isTemporary"
        )
        return tables_df.select(lower("tableName").alias("table_name"))


class Table(Protocol):
    """The table interface used by append-only jobs."""

    name: str
    schema: Schema

    def create(self) -> Self:
        """Create the table if it doesn't exist, preserving any data at its location."""

    def read(self) -> DataFrame:
        """Read the committed rows."""

    def append_stream(self, df: DataFrame, checkpoint: Checkpoint) -> StreamingQuery:
        """Start a streaming append with exactly-once semantics."""


class CatalogTable:
    """An unpartitioned table with no key, stored as Parquet or in a table format such as Iceberg.

    Spark's Parquet sink tracks committed files in a metadata log, and readers see only those files.
    A Parquet table therefore accepts either batch appends or one stream, and rejects other writes.
    This restriction does not apply to table formats or to `DayTable`.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace,
        table_name: str,
        schema: Schema = READING,
        provider: str = "parquet",
    ):
        self.spark = spark
        self.name = namespace.qualified(table_name)
        self.location = namespace.location_of(table_name)
        self.schema = schema
        self._namespace = namespace
        self._provider = provider
        # Table formats manage their own files.
        self._files = Folder(spark, self.location) if provider == "parquet" else None

    def create(self) -> Self:
        """Create the namespace and table if they don't exist, preserving any existing data."""
        self._namespace.create(self.spark)
        if self._files:
            self._files.create()
        self.spark.sql(self.definition())
        return self

    def definition(self) -> str:
        """Return the `CREATE TABLE` statement."""
        location = self._files.uri if self._files else self.location
        statement = (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.schema)})"
            f" USING {self._provider} LOCATION {to_sql_literal(location)}"
        )
        if self._provider == "iceberg":
            statement += " TBLPROPERTIES ('format-version' = '2')"
        return statement

    def read(self) -> DataFrame:
        """Read the committed rows."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def stream(self) -> DataFrame:
        """Stream the committed rows and all subsequent appends."""
        return create_rate_limited_reader(self.spark).table(self.name)

    def describe(self) -> DataFrame:
        """Return each catalog column's `ordinal` (1-based), `column_name` and `data_type`."""
        column_structs = [
            struct(lit(ordinal), lit(name), lit(data_type))
            for ordinal, (name, data_type) in enumerate(
                self.spark.table(self.name).dtypes, 1
            )
        ]
        columns_df = self.spark.tvf.inline(array(*column_structs))
        return columns_df.toDF("ordinal", "column_name", "data_type")

    def append(self, df: DataFrame) -> None:
        """Append a batch."""
        if self._files and self._files.exists(_SINK_LOG):
            raise UnsafeWriteError(
                f"{self.name} is written by a stream; publish the rows to it"
            )
        conform_to_schema(df, self.schema).write.insertInto(self.name)

    def append_stream(self, df: DataFrame, checkpoint: Checkpoint) -> StreamingQuery:
        """Start an exactly-once streaming append that commits each micro-batch atomically."""
        if self._files:
            self._reserve_for(checkpoint.writer_id(self.spark))
        writer = (
            conform_to_schema(df, self.schema)
            .writeStream.format(self._provider)
            .outputMode("append")
        )
        return checkpoint.applied_to(writer).toTable(self.name)

    def _reserve_for(self, writer_id: str) -> None:
        """Claim the table for a single streaming writer, or raise if another writer has used it.

        Otherwise the sink would hide pre-existing rows and skip a new checkpoint's batches.
        """
        unowned_files = [] if self._files.exists(_OWNER_FILE) else self._files.names()
        has_batch_data = any(not name.startswith(("_", ".")) for name in unowned_files)
        if (
            has_batch_data
            or self._files.write_once(_OWNER_FILE, writer_id) != writer_id
        ):
            raise UnsafeWriteError(
                f"{self.name} holds rows from another writer; resume that writer's checkpoint,"
                " or use a table that is partitioned by day"
            )


def to_sql_literal(text: str) -> str:
    """Quote `text` as a SQL string literal, for DDL clauses that can't be parameterized."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
