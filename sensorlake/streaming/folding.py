"""Incremental streaming aggregations, maintained by appending each batch's partial aggregates.

Spark's windowed aggregation must either drop late readings or keep every window in its state store
forever. Here each batch is aggregated independently and appended, and a view merges the partial
aggregates. Readings can therefore be years late, and an append never reads or rewrites stored data.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from sensorlake.schema import Schema
from sensorlake.sources.checkpoints import BatchId, Checkpoint
from sensorlake.sources.day_table import Day, DayTable, source_batch
from sensorlake.sources.tables import Namespace


@dataclass(frozen=True)
class IncrementalAggregation:
    """An aggregation whose partial results can be merged in any order.

    `summarize` reduces input to partial aggregates matching `schema`, partitioned by the date of
    `day_of`. `combine` is a SQL query over `{parts}` that merges partial aggregates within a day.
    `finish` is a SQL query over `{parts}` that computes the final result from the merged rows.
    """

    schema: Schema
    day_of: str | None
    summarize: Callable[[DataFrame], DataFrame]
    combine: str
    finish: str = "SELECT * FROM {parts}"


class AggregateView:
    """A view `name` exposing an aggregation's current result, backed by the table `<name>_parts`.

    The stream pauses to `compact` every `compact_every` batches: hourly at the usual batch rate.
    """

    compact_every = 720

    def __init__(
        self,
        spark: SparkSession,
        namespace: Namespace,
        name: str,
        aggregation: IncrementalAggregation,
    ):
        self.name = namespace.qualified(name)
        self.parts = DayTable(
            spark, namespace, f"{name}_parts", aggregation.schema, aggregation.day_of
        ).create()
        self._fold = aggregation
        query = aggregation.finish.format(
            parts=f"({aggregation.combine.format(parts=self.parts.name)})"
        )
        spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name} AS {query}")

    def add(self, df: DataFrame, batch_id: BatchId) -> None:
        """Aggregate a batch and append the result idempotently, compacting when due."""
        self.parts.append(self.parts.clustered(self._fold.summarize(df)), batch_id)
        if (batch_id.number + 1) % self.compact_every == 0:
            self.compact()

    def start(self, df: DataFrame, checkpoint: Checkpoint) -> StreamingQuery:
        """Start a streaming query that keeps the view up to date."""
        return checkpoint.for_each_batch(df, self.add)

    def read(self) -> DataFrame:
        """Read the current result."""
        self.parts.spark.catalog.refreshTable(self.parts.name)
        return self.parts.spark.table(self.name)

    def compact(self, days: Collection[Day] | None = None) -> None:
        """Merge the partial aggregates in partitions with new appends, to keep reads fast."""
        uncompacted_df = self.parts.scan(days).where(isnotnull(source_batch()["batch"]))
        if changed_days := self.parts.days_in(uncompacted_df):
            self.parts.rewrite(self._combined, changed_days)

    def _combined(self, partials_df: DataFrame) -> DataFrame:
        return self.parts.clustered(
            self.parts.spark.sql(self._fold.combine, parts=partials_df)
        )


def weighted_mean_sql(mean_col: str, weight_col: str) -> str:
    """Return SQL for the weighted mean of partial means. It is null if the total weight is zero."""
    return (
        f"try_divide(sum({mean_col} * {weight_col}), sum({weight_col})) AS {mean_col}"
    )
