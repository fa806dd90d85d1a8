"""Compute the connected components of an edge list by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, lit, xxhash64

from sensorlake.llm.arrays import columns
from sensorlake.llm.frames import checkpoint_to_storage, scratch_tables
from sensorlake.operators.joins import null_safe_join


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each `node` of the edges (`left`, `right`) with the smallest node in its `component`.

    In each iteration, every task finds the components of its own partition. Nodes that span
    partitions connect those local components, forming the next, smaller graph. Edges are
    repartitioned by a new hash of their endpoints each time, so long chains shrink geometrically
    and high-degree nodes are spread across many tasks.
    """
    with scratch_tables(edges_df.sparkSession) as checkpoint:
        edges_df, parent_mappings = checkpoint(edges_df.select("left", "right")), []
        while (num_partitions := math.ceil(edges_df.count() / edges_per_task)) > 1:
            hashes = [
                xxhash64(side, lit(len(parent_mappings))) for side in ("left", "right")
            ]
            partitioned_df = edges_df.repartitionByRange(
                num_partitions, least(*hashes), greatest(*hashes)
            )
            min_component = F.min("component").over(Window.partitionBy("node"))
            merged_df = checkpoint(
                _merge_within_partitions(partitioned_df).withColumn(
                    "parent", min_component
                )
            )
            parent_mappings.append(merged_df.select("node", "parent").distinct())
            cross_edges_df = merged_df.where("component != parent").select(
                "parent", "component"
            )
            edges_df = checkpoint(cross_edges_df.toDF("left", "right").distinct())

        labels_df = _merge_within_partitions(edges_df.coalesce(1))
        for parents_df in reversed(parent_mappings):
            joined_df = null_safe_join(
                parents_df,
                checkpoint(labels_df.toDF("parent", "component")),
                ["parent"],
                "left",
            )
            labels_df = joined_df.select(
                "node", coalesce("component", "parent").alias("component")
            )
        return checkpoint_to_storage(labels_df)


def with_components(df: DataFrame, node_col: str, labels_df: DataFrame) -> DataFrame:
    """Add the `component_id` of each node in `node_col`. Unlabelled nodes use their own id."""
    joined_df = null_safe_join(
        df, labels_df.toDF(node_col, "component_id"), [node_col], "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", node_col))


def find_local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = inverse.reshape(2, -1)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _merge_within_partitions(edges_df: DataFrame) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            endpoints = columns(
                pa.Table.from_batches(partition_batches), "left", "right"
            )
            yield pa.record_batch(
                list(find_local_components(*endpoints)), ["node", "component"]
            )

    return edges_df.mapInArrow(merge_partition, "node bigint, component bigint")
