"""Detect skewed groups that are too large for one task, and range-partition them into slices.

Boundaries come from a bounded-size sample. They affect how work is distributed, never the result.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    count,
    floor,
    from_json,
    get,
    lit,
    min_by,
    rand,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from sensorlake.functions.evaluation import evaluate_once

MIN_SLICE_ROWS = 50_000
SLICES_PER_TASK = 4
# These two limit the size of the collected sample, and therefore the number of slices.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 8

# Sort keys are serialized as JSON because timestamps from bad clocks can exceed datetime's range.
_MICROSECOND_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SliceBoundaries:
    """Slice boundaries for large groups, as expressions on the key and order columns."""

    # Whether a row's group is large enough to be sliced.
    is_cut: Column
    # The sort key compared with the boundaries: a row's group hash, then its order columns.
    position: Column
    # The boundaries as a balanced binary search tree, with one array per level.
    levels: list[Column]
    # Whether any set of rows with the same sort key, which can't be split, fills a whole slice.
    crowded: bool

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a column counting the boundaries at or before each row; null for unsliced groups.

        One projection per level keeps the search in codegen, which a lambda would prevent.
        """
        node = col(name)
        df = df.withColumn(name, when(self.is_cut, 0))
        for level in self.levels:
            branch = when(get(level, node) <= self.position, 1).otherwise(0)
            df = df.withColumn(name, 2 * node + branch)
        return df.withColumn(name, evaluate_once(node))


def compute_slice_boundaries(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> SliceBoundaries | None:
    """Sample in one pass to find boundaries for groups of two or more slices; None if no such group."""
    group = xxhash64(*key)
    # This fraction yields enough samples for even the smallest slice, so other rows are skipped.
    fraction = min(1.0, 10 * SAMPLES_PER_SLICE / MIN_SLICE_ROWS)
    sort_keys = df.sample(fraction, seed=1).select(group.alias("group"), *order)
    sample = _collect_sorted_sample(sort_keys)
    if not sample:
        return None

    rows_per_sample = sum(row.stands_for for row in sample) / len(sample) / fraction
    stride = max(SAMPLES_PER_SLICE, math.ceil(MIN_SLICE_ROWS / rows_per_sample))
    large_groups, boundaries = [], []
    for group_hash, group_rows in groupby(sample, key=lambda row: row.group):
        group_sort_keys = [row.position for row in group_rows]
        if len(group_sort_keys) >= 2 * stride:
            large_groups.append(group_hash)
            boundaries += group_sort_keys[stride::stride]
    if not boundaries:
        return None

    def to_array_literal(json_values: list[str]) -> Column:
        json_array = lit(f"[{','.join(json_values)}]")
        return from_json(
            json_array, ArrayType(sort_keys.schema), _MICROSECOND_FORMAT_OPTIONS
        )

    steps = [2**level for level in reversed(range(len(boundaries).bit_length()))]
    max_ties = max(Counter(row.position for row in sample).values())
    return SliceBoundaries(
        is_cut=group.isin(large_groups),
        position=struct(group.alias("group"), *order),
        levels=[to_array_literal(boundaries[step - 1 :: 2 * step]) for step in steps],
        crowded=max_ties >= stride,
    )


def _collect_sorted_sample(sort_keys: DataFrame) -> list[Row]:
    """Collect a sorted sample sized to the cluster's parallelism, one row per random bucket."""
    spark = sort_keys.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    num_buckets = min(SLICES_PER_TASK * num_tasks, MAX_SLICES) * SAMPLES_PER_SLICE
    columns = sort_keys.columns
    sampled_values = (min_by(name, "draw").alias(name) for name in columns)
    sort_key_json = to_json(struct(*columns), _MICROSECOND_FORMAT_OPTIONS)
    return (
        sort_keys.withColumn("draw", rand(seed=0))
        .groupBy(floor(col("draw") * num_buckets))
        .agg(count("*").alias("stands_for"), *sampled_values)
        .orderBy(*columns)
        .limit(num_buckets)
        .select("stands_for", "group", sort_key_json.alias("position"))
        .collect()
    )
