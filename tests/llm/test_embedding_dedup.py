"""Test the pigeonhole similarity join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from sensorlake.llm import embedding_dedup
from sensorlake.llm.embedding_dedup import EmbeddingDedup
from tests.compare import assert_same_rows
from tests.llm.corpus import reference_connected_components, with_clashing_columns

EMBEDDING = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(
    "dims, dedup",
    [
        (64, EmbeddingDedup()),
        (20, EmbeddingDedup(0.9, block_dims=3, shard_values=20 * 60)),
        (16, EmbeddingDedup(min_cells=40, shard_values=16 * 50)),
        (3, EmbeddingDedup(0.999, min_cells=500)),
    ],
)
def test_matches_brute_force_for_clusters_near_threshold(spark, dims, dedup):
    rng = np.random.default_rng(dims)
    centroids = rng.normal(size=(40, dims))[rng.zipf(1.5, 600) % 40]
    noise = math.sqrt(1 / dedup.min_cosine - 1) * rng.normal(size=centroids.shape)
    vectors = ((centroids + noise) * rng.uniform(0.1, 10, (600, 1)))[
        rng.integers(600, size=700)
    ]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= dedup.min_cosine
    component_ids = reference_connected_components(
        range(700), np.argwhere(adjacency).tolist()
    )
    assert_same_rows(
        dedup.mark_near_copies(
            spark.createDataFrame(enumerate(vectors.tolist()), EMBEDDING)
        ),
        [
            (n, int(adjacency[n].sum()) - 1, component_ids[n], component_ids[n] == n)
            for n in range(700)
        ],
    )


def test_invalid_vectors_never_match_and_similarity_is_scale_invariant(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    similar_rows = [
        (20, [3e300, 4e300]),
        (21, [3e-320, 4e-320]),
        (22, [3.0, 4.0]),
        (22, [1.0, 9.0]),
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *similar_rows,
        (None, [3.0, 4.0]),
        (23, [3.0, 4.0, 0.0]),
        (24, [-3.0, -4.0]),
    ]
    embeddings = with_clashing_columns(spark.createDataFrame(rows, EMBEDDING))
    assert_same_rows(
        EmbeddingDedup().mark_near_copies(embeddings),
        [(n, 0, n, True) for n in (*range(12), 23, 24)]
        + [(n, 2, 20, n == 20) for n in (20, 21, 22)],
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(0, [1.0, 0.0]), (1, [3.0, 4.0]), (2, [3.0, -4.000001])]
    marked = EmbeddingDedup(0.6).mark_near_copies(
        spark.createDataFrame(rows, EMBEDDING)
    )
    assert_same_rows(marked, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True)])


def test_matches_vectors_whose_dimensionality_has_no_grid(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "_QUANTILE_ROWS", 1)
    vectors = [[3.0, 4.0], [3.0, 4.1], [1.0, 2.0, 2.0], [1.0, 2.0, 2.1]]
    marked = EmbeddingDedup().mark_near_copies(
        spark.createDataFrame(enumerate(vectors), EMBEDDING)
    )
    assert_same_rows(
        marked, [(0, 1, 0, True), (1, 1, 0, False), (2, 1, 2, True), (3, 1, 2, False)]
    )
