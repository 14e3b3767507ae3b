import math

import numpy as np
import pytest

from railgap.llm.embedding_dedup import deduplicate_embeddings
from tests.llm.corpus import assert_same_rows, min_component_ids

SCHEMA = "vec_id long, embedding array<double>, kept string, node string"


def brute_force(rows, threshold):
    def normalize(vector):
        if (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    normalized = [normalize(vector) for _, vector in rows]
    valid_indices = [i for i, vector in enumerate(normalized) if vector is not None]
    edges = [
        (a, b)
        for a in valid_indices
        for b in valid_indices
        if a != b
        and len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= threshold
    ]
    degrees = np.bincount([a for a, _ in edges], minlength=len(rows)).tolist()
    ids = [vec_id for vec_id, _ in rows]
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, degrees, min_component_ids(ids, edges)
        )
    ]


def assert_matches_brute_force(spark, rows, threshold=0.9, **options):
    vectors_df = spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], SCHEMA
    )
    assert_same_rows(
        deduplicate_embeddings(vectors_df, threshold, **options),
        brute_force(rows, threshold),
    )


@pytest.mark.parametrize(
    ("decay", "tile_rows", "threshold"),
    [(1.0, 10_000, 0.9), (0.7, 90, 0.9), (0.9, 300, 0.97)],
)
def test_similarity_graph_matches_brute_force(spark, decay, tile_rows, threshold):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(120, 32))
    assigned_centroids = centroids[np.minimum(rng.integers(180, size=800), 119)]
    vectors = (
        assigned_centroids
        + rng.normal(size=(800, 32)) * rng.uniform(0.05, 0.5, (800, 1))
    ) * decay ** np.arange(32)
    assert_matches_brute_force(
        spark,
        list(zip(rng.permutation(800).tolist(), vectors.tolist())),
        threshold,
        tile_rows=tile_rows,
    )


def test_components_are_transitive_and_respect_exact_threshold(spark):
    threshold_angle = math.acos(0.9)
    angles = [
        0,
        threshold_angle - 1e-9,
        2 * threshold_angle - 2e-9,
        3 * threshold_angle - 1e-9,
    ]
    assert_matches_brute_force(
        spark,
        [(9 - i, [math.cos(angle), math.sin(angle)]) for i, angle in enumerate(angles)],
        tile_rows=1,
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_vectors = [
        [1.0, 1.0],
        [1e300, 1e300],
        [1e-300, 1.1e-300],
        [-1.0, -1.0],
        [1.0, 1.0, 0.0],
        [1.0, 1.0, 0.1],
        [5.0],
    ]
    rows = list(enumerate(invalid_vectors + valid_vectors + [[0.0, 3.0]] * 300))
    assert_matches_brute_force(
        spark, [*rows, rows[12], (None, [2.0, 2.0]), (None, None)]
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])
