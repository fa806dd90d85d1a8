"""Find near-duplicate vectors with an exact similarity join, using pigeonhole subspace filtering.

Unit vectors with cosine similarity of at least c are within a squared distance of 2 - 2c. If their
rotated coordinates are split into blocks, at least one block contributes no more than its
proportional share of that distance, so a range join in each low-dimensional block yields every
match as a candidate. Each pair is verified on the full vectors in the first block that yields it.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sensorlake.llm.arrays import RaggedArray, columns, mix64
from sensorlake.llm.components import (
    connected_components,
    find_local_components,
    with_components,
)
from sensorlake.llm.frames import (
    CheckpointFn,
    bigint_schema,
    checkpoint_to_storage,
    salted_join,
    deduplicate_by_key,
    scratch_tables,
    with_group_aggregates,
)
from sensorlake.llm.grids import Grid

# Coordinates are fixed-point multiples of 1 / _UNIT, so sums are exact and identical across tasks.
_UNIT = float(1 << 20)

# Vectors per plane-sweep strip, and vector elements per verification batch.
_STRIP_ROWS, _VERIFIED_VALUES = 64, 1 << 20

# Vectors sampled to compute the grid quantiles, and vectors per cell assignment batch.
_QUANTILE_ROWS, _PLACED_ROWS = 2048, 1024

_CELL = ["cell", "dims", "block"]


class Subspaces:
    """A fixed rotation, its coordinate `blocks`, and their squared distance limits (`budgets`)."""

    def __init__(self, dims: int, block_dims: int, min_cosine: float):
        offsets = (
            np.linspace(0, dims, math.ceil(dims / block_dims) + 1).round().astype(int)
        )
        rounding_margin = 3 * dims
        max_distance = _UNIT * math.sqrt(2 - 2 * min_cosine) + rounding_margin
        self.blocks = [slice(*bounds) for bounds in pairwise(offsets)]
        self.budgets = max_distance**2 * np.diff(offsets) / dims

        # Random sign flips and then a cosine transform spread any direction over all coordinates.
        axes = np.arange(dims) + 0.5
        dct_matrix = math.sqrt(2 / dims) * np.cos(np.pi / dims * np.outer(axes, axes))
        signs = np.where(
            mix64(np.arange(dims, dtype=np.uint64)).view(np.int64) < 0, -1, 1
        )
        self._rotation = np.rint(_UNIT * signs[:, None] * dct_matrix)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise and rotate the vectors, returning fixed-point coordinates."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.rint(np.rint(_UNIT * unit_vectors) @ self._rotation / _UNIT)


@dataclass(frozen=True)
class EmbeddingDedup:
    """Matches vectors whose cosine similarity, in double precision, is at least `min_cosine`.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match.
    Neither do vectors of different dimensions. Rows are deduplicated by `vec_id`, keeping the
    greatest vector. Rows with a null `vec_id` are dropped, and other columns are ignored.

    Each block's range join is partitioned over a grid of at least `min_cells` cells, sized for
    about `shard_values` vector elements per cell. As the table grows, each vector is therefore
    compared with a smaller fraction of it. Oversized cells are split into shards, and each pair of
    shards (a tile) is compared in one task.
    """

    min_cosine: float = 0.95
    block_dims: int = 8
    min_cells: int = 8
    shard_values: int = 1 << 20

    def __post_init__(self):
        if (
            not -1 <= self.min_cosine <= 1
            or min(self.block_dims, self.shard_values) < 1
        ):
            raise ValueError(
                f"{self} needs a cosine from -1 to 1, and room in blocks and shards"
            )

    def mark_near_copies(self, embeddings_df: DataFrame) -> DataFrame:
        """Flag near-duplicate embeddings: return `n_links`, `component_id` and `kept` per `vec_id`.

        `kept` is true for the vector with the smallest id in each connected component.
        """
        df = embeddings_df.select(col("vec_id").cast("bigint"), "embedding")
        df = deduplicate_by_key(df, "vec_id", "embedding")
        is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
        valid_df = df.where(is_finite & exists("embedding", lambda value: value != 0))
        aggs = [F.min("vec_id").alias("leader"), count("*").alias("copies")]
        with scratch_tables(embeddings_df.sparkSession) as checkpoint:
            members_df = checkpoint(
                with_group_aggregates(valid_df, ["embedding"], aggs, ["vec_id"])
            )
            matches_df = checkpoint(
                self._neighbours(
                    members_df.where("vec_id = leader").drop("leader"), checkpoint
                )
            )
            labels_df = connected_components(
                matches_df.select("root", "vec_id").toDF("left", "right")
            )
            degrees_df = matches_df.groupBy(col("vec_id").alias("leader")).agg(
                F.sum("n").alias("n")
            )
            leaders_df = with_components(degrees_df, "leader", labels_df)
            labelled_df = salted_join(
                members_df, leaders_df, "leader", ["vec_id"], "left"
            )

            n_links = expr("coalesce(n, 0) + coalesce(copies - 1, 0)").alias("n_links")
            component = coalesce("component_id", "leader", "vec_id").alias(
                "component_id"
            )
            result_df = df.join(labelled_df, "vec_id", "left").select(
                "vec_id", n_links, component
            )
            return checkpoint_to_storage(
                result_df.withColumn("kept", col("component_id") == col("vec_id"))
            )

    def _neighbours(self, vectors_df: DataFrame, checkpoint: CheckpointFn) -> DataFrame:
        """Return the match count `n` and local component `root` per tile and matched vector."""
        tiles_df = self._tiles(checkpoint(self._cells(vectors_df))).join(
            vectors_df, "vec_id"
        )

        def join_tile(table: pa.Table) -> pa.Table:
            return self._links_within(table.combine_chunks().to_batches()[0])

        by_tile = tiles_df.groupBy(*_CELL, "low", "high")
        return by_tile.applyInArrow(join_tile, bigint_schema(["vec_id", "n", "root"]))

    def _grids(self, vectors_df: DataFrame) -> dict[tuple[int, int], Grid]:
        """Fit a grid per vector length and block. Lengths missing from the sample use one cell."""
        shuffled_df = vectors_df.orderBy(xxhash64("vec_id"), "vec_id").select(
            "embedding"
        )
        sample = shuffled_df.limit(_QUANTILE_ROWS).toArrow()
        total_rows = vectors_df.count()
        grids = {}
        for dims, batch in _group_by_dimension(sample.combine_chunks().to_batches()):
            space = Subspaces(dims, self.block_dims, self.min_cosine)
            points = space.rotate(_to_scaled_matrix(batch))
            num_values = dims * total_rows * len(batch) / len(sample)
            num_cells = max(self.min_cells, num_values / self.shard_values)
            for block, axes in enumerate(space.blocks):
                grids[dims, block] = Grid.fit(points[:, axes], num_cells)
        return grids

    def _cells(self, vectors_df: DataFrame) -> DataFrame:
        """Assign each vector, per block, to its `home` cell and replicate it to nearby cells."""

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dims, batch in _group_by_dimension(batches):
                space = Subspaces(dims, self.block_dims, self.min_cosine)
                for chunk in pa.table(batch).to_batches(_PLACED_ROWS):
                    points = space.rotate(_to_scaled_matrix(chunk))
                    for block, (axes, max_sq_dist) in enumerate(
                        zip(space.blocks, space.budgets)
                    ):
                        grid = grids.get((dims, block), Grid(cuts=[]))
                        indices, cells, is_home = grid.place(
                            points[:, axes], max_sq_dist
                        )
                        constants = [
                            np.full(len(indices), value) for value in (dims, block)
                        ]
                        arrays = [
                            chunk["vec_id"].take(indices),
                            cells,
                            *constants,
                            is_home,
                        ]
                        yield pa.record_batch(arrays, [*bigint_cols, "home"])

        grids = self._grids(vectors_df)
        bigint_cols = ["vec_id", *_CELL]
        return vectors_df.mapInArrow(
            assign_cells, f"{bigint_schema(bigint_cols)}, home boolean"
        )

    def _tiles(self, cells_df: DataFrame) -> DataFrame:
        """Assign each row a `shard` and replicate it to the tiles (`low`, `high`) that need it.

        A cell's `home` rows occupy its first shards, so replicas are only compared with those.
        """

        def count_shards(row_count: Column) -> Column:
            return ceil(row_count * col("dims") / self.shard_values)

        is_home = col("home")
        home_shards = col("inhabited")
        total_shards = col("shards")
        row_counts = {"inhabited": count_if(is_home), "shards": count("*")}
        aggs = [
            count_shards(row_count).alias(name)
            for name, row_count in row_counts.items()
        ]
        sized_df = with_group_aggregates(
            cells_df, _CELL, aggs, ["vec_id"], home_shards > 0
        )
        shard = pmod(
            xxhash64("vec_id"), when(is_home, home_shards).otherwise(total_shards)
        )
        other_shard = explode(
            sequence(lit(0), when(is_home, total_shards).otherwise(home_shards) - 1)
        )
        shard_pairs_df = sized_df.select(
            "vec_id", *_CELL, is_home, shard.alias("shard"), other_shard.alias("other")
        )
        tile_keys = {"low": least("shard", "other"), "high": greatest("shard", "other")}
        return shard_pairs_df.withColumns(tile_keys).drop("other")

    def _links_within(self, tile: pa.RecordBatch) -> pa.Table:
        """Compute a tile's match counts and local components without storing the full edge list."""
        dims, block, low, high = (
            key[0] for key in columns(tile, "dims", "block", "low", "high")
        )
        vec_id, copies, is_home, shard = columns(
            tile, "vec_id", "copies", "home", "shard"
        )
        space = Subspaces(dims, self.block_dims, self.min_cosine)
        vectors = _to_scaled_matrix(tile)
        points = space.rotate(vectors)
        norms = np.linalg.norm(vectors, axis=1)
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))

        candidates = _range_join(
            points[:, space.blocks[block]], is_home, space.budgets[block]
        )
        for pairs in _batch_pairs(candidates, max(1, _VERIFIED_VALUES // dims)):
            pairs = pairs[:, (shard[pairs[0]] != shard[pairs[1]]) | (low == high)]
            for axes, max_sq_dist in zip(space.blocks[:block], space.budgets):
                diffs = points[pairs[0], axes] - points[pairs[1], axes]
                pairs = pairs[:, np.square(diffs).sum(axis=1) > max_sq_dist]
            dot_products = np.einsum("ij,ij->i", vectors[pairs[0]], vectors[pairs[1]])
            edges = pairs[
                :, dot_products / norms[pairs].prod(axis=0) >= self.min_cosine
            ]
            np.add.at(degrees, edges.ravel(), copies[edges[::-1]].ravel())
            old_roots, new_roots = find_local_components(*roots[edges])
            roots[old_roots] = new_roots
            roots = roots[roots]
        return pa.table({"vec_id": vec_id, "n": degrees, "root": vec_id[roots]}).filter(
            degrees > 0
        )


def _to_scaled_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the vectors, each scaled by a power of two so its norm can't overflow or underflow."""
    values = RaggedArray.from_lists(batch["embedding"]).values
    vectors = values.astype(np.float64).reshape(len(batch), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _group_by_dimension(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by embedding dimension, yielding the dimension and its rows."""
    for batch in batches:
        lengths = batch["embedding"].value_lengths().to_numpy()
        yield from (
            (dims, batch.filter(lengths == dims))
            for dims in np.unique(lengths).tolist()
        )


def _range_join(
    points: np.ndarray, is_home: np.ndarray, max_sq_dist: float
) -> Iterator[np.ndarray]:
    """Yield index pairs within `max_sq_dist` that include a home point, using a plane sweep."""
    order = np.argsort(points[:, -1])
    radius = math.sqrt(max_sq_dist)
    points, is_home = points[order], is_home[order]
    sq_norms = np.square(points).sum(axis=1)
    sweep_coords = points[:, -1].copy()
    # The dot product of a query row and a target row is the squared distance between their points.
    queries = np.column_stack([-2 * points, sq_norms, np.ones(len(points))])
    targets = np.column_stack([points, np.ones(len(points)), sq_norms])
    home_indices = np.flatnonzero(is_home)
    for offset in range(0, len(home_indices), _STRIP_ROWS):
        strip = home_indices[offset : offset + _STRIP_ROWS]
        start, end = np.searchsorted(
            sweep_coords, sweep_coords[strip[[0, -1]]] + [-radius - 1, radius + 1]
        )
        matches = np.flatnonzero(queries[strip] @ targets[start:end].T <= max_sq_dist)
        left = strip[matches // (end - start)]
        right = start + matches % (end - start)
        yield order[np.stack([left, right])[:, (left < right) | ~is_home[right]]]


def _batch_pairs(pairs: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Rebatch pairs into batches of `size`. The final batch is smaller and may be empty."""
    pending = np.empty((2, 0), np.int64)
    for chunk in pairs:
        pending = np.hstack([pending, chunk])
        while pending.shape[1] >= size:
            yield pending[:, :size]
            pending = pending[:, size:]
    yield pending
