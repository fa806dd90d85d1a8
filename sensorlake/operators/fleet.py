"""Fleet operators: device inventory, id alias detection, and grouping of devices into sites."""

from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count_if,
    least,
    lit,
    lower,
    pandas_udf,
    struct,
    when,
    xxhash64,
)

from sensorlake.operators.joins import null_safe_join
from sensorlake.operators.thinning import pre_aggregate_partitions
from sensorlake.sources.scratch import materialize, materialize_and_free


def build_device_inventory(stored: DataFrame, logged: DataFrame) -> DataFrame:
    """Return each device's reading counts in the table and the log, and its last arrival time.

    `status` is `new` if the device is only in the log, `gone` if only in the table, else `active`.
    """
    combined_df = stored.selectExpr("device_id", "true AS is_stored").unionByName(
        logged.selectExpr("device_id", "false AS is_stored", "logged_at"),
        allowMissingColumns=True,
    )
    status = (
        when(col("stored_readings") == 0, "new")
        .when(col("logged_readings") == 0, "gone")
        .otherwise("active")
    )
    return (
        combined_df.where("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(
            count_if("is_stored").alias("stored_readings"),
            count_if(~col("is_stored")).alias("logged_readings"),
            F.max("logged_at").alias("last_arrival"),
        )
        .withColumn("status", status)
    )


def find_id_aliases(readings: DataFrame) -> DataFrame:
    """Find aliases of a device id that differ only in case, padding or Unicode normalization.

    Each alias has its `readings` count and the canonical `usual_id`: the most frequent variant,
    with ties broken by byte order. Only distinct ids are passed to the Python UDF.
    """

    @pandas_udf("string")
    def normalize_nfc(ids: pd.Series) -> pd.Series:
        return ids.str.normalize("NFC")

    trimmed_id = btrim("device_id", lit(" \t\r\n"))
    id_counts = materialize(
        readings.where("device_id IS NOT NULL")
        .groupBy("device_id")
        .agg(F.count("*").alias("readings"))
        .withColumn("plain_id", lower(normalize_nfc(trimmed_id)))
    )
    most_frequent_id = F.min(struct(-col("readings"), "device_id")).device_id
    canonical_ids = id_counts.groupBy("plain_id").agg(
        most_frequent_id.alias("usual_id")
    )
    return (
        null_safe_join(id_counts, canonical_ids, ["plain_id"])
        .where("device_id != usual_id")
        .select("device_id", "readings", "usual_id")
    )


def find_connected_devices(pairs: DataFrame) -> DataFrame:
    """Find the connected components of (`device_a`, `device_b`) pairs, labelled by lowest id.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In every iteration, each device
    merges into the neighbour with the lowest hash. That shrinks any graph by a constant factor, so
    even a long chain converges quickly, and no task has to hold an entire component.

    The number of pairs in a site is quadratic in its devices, so they are never materialized. Each
    task first reduces its pairs to one edge per device, which preserves the components.
    """
    directed_edges = pairs.selectExpr("device_a AS one", "device_b AS other")
    symmetrize_sql = (
        "inline(array(struct(one, other), struct(other AS one, one AS other)))"
    )
    edges = materialize_and_free(
        pre_aggregate_partitions(directed_edges, _to_star_edges).selectExpr(
            symmetrize_sql
        )
    )
    labels = edges.selectExpr("one AS device_id", "one AS label").distinct()
    for iteration in count():
        if edges.isEmpty():
            break
        min_priority = F.min(
            least(
                _random_priority("one", iteration), _random_priority("other", iteration)
            )
        )
        merges = materialize_and_free(
            edges.groupBy("one").agg(min_priority.device.alias("into"))
        )
        labels = materialize_and_free(_apply_merges(labels, "label", merges))
        contracted_edges = _apply_merges(
            _apply_merges(edges, "one", merges), "other", merges
        )
        edges = materialize_and_free(contracted_edges.where("one != other").distinct())

    components = labels.groupBy("label").agg(
        F.min("device_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return null_safe_join(labels, components, ["label"]).drop("label")


def _to_star_edges(links: pa.Table) -> pa.Table:
    """Return an edge from each device to the lowest id in its component, which may be itself."""
    devices = (
        pa.chunked_array([*links["one"].chunks, *links["other"].chunks]).unique().sort()
    )
    endpoints = np.array(
        [pc.index_in(column, devices).to_numpy() for column in links.columns]
    )
    parents = np.arange(len(devices))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table([devices, devices.take(parents)], schema=links.schema)


def _random_priority(device_col: str, iteration: int) -> Column:
    """Build a hash-based merge priority. Iteration 0 uses only the id, to collapse stars at once."""
    priority = xxhash64(device_col, lit(iteration)) if iteration else lit(0)
    return struct(priority.alias("draw"), col(device_col).alias("device"))


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each device in `column` with its merge target (`into`), if it has one."""
    joined_df = null_safe_join(
        df, merges.withColumnRenamed("one", column), [column], "left"
    )
    return joined_df.withColumn(column, coalesce("into", column)).drop("into")
