"""Catalog jobs that create, list, describe and scan the readings table."""

from pyspark.sql import DataFrame, SparkSession

from sensorlake.plans.workspace import Workspace
from sensorlake.sources.datasets import READINGS


def create_table_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the table, repeat the create as every launch does, and scan it by name.

    Table creation is idempotent, so a job does not need to know whether it is the first to run.
    """
    table = Workspace(spark).table()
    if not table.read().isEmpty():
        raise RuntimeError(f"the new table {table.name} already holds rows")
    table.append(READINGS.read(spark, data_dir))
    return table.create().read()


def append_stream(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append a stream of typed readings to a table unchanged, including duplicates and nulls."""
    workspace = Workspace(spark, store)
    table = workspace.table()
    table.append_stream(
        READINGS.stream(spark, data_dir), workspace.checkpoint()
    ).awaitTermination()
    return table.read()


def show_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings to a new namespace and list its tables.

    The list comes from the catalog, so it matches what any SQL client will see.
    """
    workspace = Workspace(spark)
    workspace.table().append(READINGS.read(spark, data_dir))
    return workspace.namespace.tables(spark)


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings and list the columns and types registered in the catalog.

    Compare the result with `schema.READING` to verify that the declared schema was preserved.
    """
    table = Workspace(spark).table()
    table.append(READINGS.read(spark, data_dir))
    return table.describe()
