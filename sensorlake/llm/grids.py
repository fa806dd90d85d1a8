"""Partition a low-dimensional space into balanced grid cells to distribute a range join."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from sensorlake.llm.arrays import mix64


@dataclass(frozen=True)
class Grid:
    """A grid with ascending boundaries (`cuts`) per axis. They affect partitioning, not join results."""

    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, target_cells: float) -> Self:
        """Split the axes round-robin at sample quantiles until the target cell count is reached."""
        bins_per_axis = np.ones(sample.shape[1], np.int64)
        while bins_per_axis.prod() < target_cells:
            bins_per_axis[bins_per_axis.argmin()] += 1
        probabilities = (np.arange(1, n) / n for n in bins_per_axis)
        quantiles = (
            np.quantile(*axis_args, method="lower")
            for axis_args in zip(sample.T, probabilities)
        )
        return cls([np.unique(boundaries) for boundaries in quantiles])

    def place(
        self, points: np.ndarray, max_sq_dist: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign points to cells, returning row indices, cell ids and home-cell flags.

        Each point goes to its home cell (the one containing it) and to the nearby cells it probes.
        Two points within squared distance `max_sq_dist` are co-located in exactly one of their home
        cells. A hash of each cell pair determines which cell's points are replicated to the other.
        """
        rows = np.arange(len(points))
        sq_dists = np.zeros(len(points))
        home_cells = cells = np.zeros(len(points), np.int64)
        for coords, boundaries in zip(points.T, self.cuts):
            deltas = coords[:, None] - np.concatenate([[-np.inf], boundaries, [np.inf]])
            axis_sq_dists = np.square(
                np.maximum(-deltas[:, :-1], deltas[:, 1:]).clip(min=0)
            )
            candidates, bins = np.nonzero(
                sq_dists[:, None] + axis_sq_dists[rows] <= max_sq_dist
            )
            rows = rows[candidates]
            sq_dists = sq_dists[candidates] + axis_sq_dists[rows, bins]
            cells = cells[candidates] * (len(boundaries) + 1) + bins
            home_cells = home_cells * (len(boundaries) + 1) + np.searchsorted(
                boundaries, coords, "right"
            )
        is_assigned = (home_cells[rows] == cells) | _should_probe(
            home_cells[rows], cells
        )
        return (
            rows[is_assigned],
            cells[is_assigned],
            (home_cells[rows] == cells)[is_assigned],
        )


def _should_probe(home_cells: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
    low = np.minimum(home_cells, neighbors).view(np.uint64)
    high = np.maximum(home_cells, neighbors).view(np.uint64)
    return (mix64(mix64(low) + high).view(np.int64) < 0) == (home_cells < neighbors)
