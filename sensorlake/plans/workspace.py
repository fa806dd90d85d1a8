"""The working directory for a job's tables, topics and checkpoints."""

import uuid
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from sensorlake.deployment import Deployment
from sensorlake.functions.measures import is_false_or_null
from sensorlake.schema import MESSAGE, READING, Schema
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.day_table import DayTable
from sensorlake.sources.scratch import new_shared_path
from sensorlake.sources.tables import CatalogTable, Namespace
from sensorlake.sources.topics import LineFolder, ParquetLog, Topic
from sensorlake.streaming.folding import AggregateView, IncrementalAggregation

# A fixed batch id makes a table's initial load idempotent across runs.
FIRST_LOAD = BatchId("first-load", 0)


class Workspace:
    """A job namespace backed by the `store` directory.

    Rerunning a job with the same store resumes it. Without a store, the job starts from scratch in
    a new subdirectory of the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, store: str | None = None):
        self.spark = spark
        self.store = store.rstrip("/") if store else new_shared_path(spark, "job")
        name = f"job_{uuid.uuid5(uuid.NAMESPACE_URL, self.store).hex}"
        self.namespace = Namespace(name, f"{self.store}/tables")

    def table(self, name: str = "readings", schema: Schema = READING) -> CatalogTable:
        """Get or create an append-only table."""
        return CatalogTable(self.spark, self.namespace, name, schema).create()

    def day_table(
        self,
        name: str = "readings",
        schema: Schema = READING,
        day_of: str | None = "event_ts",
    ) -> DayTable:
        """Get or create a table that supports multiple writers and rewrites."""
        return DayTable(self.spark, self.namespace, name, schema, day_of).create()

    def table_holding(self, readings: DataFrame) -> DayTable:
        """Return a day-partitioned table with `readings` as its initial load."""
        table = self.day_table()
        table.append(readings, FIRST_LOAD)
        return table

    def aggregate(
        self, aggregation: IncrementalAggregation, name: str
    ) -> AggregateView:
        """Return the materialized view for an incremental aggregation."""
        return AggregateView(self.spark, self.namespace, name, aggregation)

    def topic(self) -> LineFolder:
        """Return a file-based topic for publishing messages."""
        return LineFolder(f"{self.store}/topic")

    def checkpoint(self, name: str = "job") -> Checkpoint:
        """Return a checkpoint with an `availableNow` trigger. Reusing a name resumes the job."""
        return Checkpoint(f"{self.store}/checkpoints/{name}", until_caught_up=True)

    def deployment(self, topic: Topic, **settings: object) -> Deployment:
        """Return a deployment that ingests a topic into `readings` and stops once caught up."""
        return Deployment(topic, self.namespace, self.checkpoint(), **settings)

    def log(self, schema: Schema = MESSAGE) -> ParquetLog:
        """Return a Parquet log for appending and streaming rows."""
        return ParquetLog(f"{self.store}/log", schema)

    def deliver(
        self,
        df: DataFrame,
        order_col: str,
        portions: int = 2,
        newest_first: bool = False,
    ) -> Iterator[DataFrame]:
        """Append rows to a log in batches (see `split_by_range`), yielding its stream after each."""
        log = self.log(dict(df.dtypes))
        batches = split_by_range(df, order_col, portions)
        for batch_df in reversed(batches) if newest_first else batches:
            log.append(batch_df)
            yield log.stream(self.spark)


def split_by_range(df: DataFrame, order_col: str, portions: int) -> list[DataFrame]:
    """Split rows into ascending `order_col` ranges of similar row count. Nulls go in the first."""
    column = col(order_col)
    data_type = dict(df.dtypes)[order_col]
    quantiles = percentile_approx(order_col, [i / portions for i in range(1, portions)])
    bounds = df.agg(quantiles.cast("array<string>")).first()[0] or [None] * (
        portions - 1
    )
    exceeds_bounds = [column > lit(bound).cast(data_type) for bound in bounds]
    predicates = [lit(True), *exceeds_bounds, lit(False)]
    return [
        df.where(above_lower & is_false_or_null(above_upper))
        for above_lower, above_upper in pairwise(predicates)
    ]
