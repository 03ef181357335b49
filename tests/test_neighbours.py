"""Test nearest-neighbour search against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from tagtide.execution import materialize, scratch_scope
from tagtide.operators import neighbours
from tagtide.operators.similarity import find_nearest_documents
from tagtide.sources.files import Location
from tests.brute_force import normalize_rows
from tests.compare import rows


def mixed_vectors(size: int, distinct_weights: int) -> np.ndarray:
    """Generate short vectors of common terms, some long vectors, and near and exact duplicates."""
    rng = np.random.default_rng(size)
    term_mask = rng.random((size, 80)) < 0.9 / np.arange(2, 82)
    term_mask[:30, :25] |= rng.random((30, 25)) < 0.8
    term_mask[30:230, 10:17] = True
    dense_vectors = normalize_rows(
        term_mask * rng.integers(1, distinct_weights + 1, term_mask.shape).astype(float)
    )
    return rng.permutation(np.vstack([dense_vectors, dense_vectors[::40]]))


def vector_frame(spark, dense_vectors: np.ndarray, scopes: np.ndarray):
    columns = {
        "scope": scopes,
        "doc_id": range(len(dense_vectors)),
        "terms": [np.flatnonzero(vector) for vector in dense_vectors],
        "weights": [vector[vector > 0] for vector in dense_vectors],
    }
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize(
    ("distinct_weights", "max_distance", "part"),
    [(1, 0.5, 5000), (3, 0.7, 150), (999, 0.4, 5000)],
)
def test_nearest_neighbours_match_brute_force(
    spark, monkeypatch, distinct_weights, max_distance, part
):
    monkeypatch.setattr(neighbours, "PART", part)
    dense_vectors = mixed_vectors(2500, distinct_weights)
    scopes = np.where(np.arange(len(dense_vectors)) % 7, "large", "small")
    distances = np.where(
        scopes[:, None] == scopes, 1 - dense_vectors @ dense_vectors.T, 1
    ).round(9)
    np.fill_diagonal(distances, 1)
    expected = [
        (doc_id, rank, related_id)
        for doc_id, nearest_ids in enumerate(
            np.argsort(distances, kind="stable")[:, :5]
        )
        for rank, related_id in enumerate(nearest_ids, 1)
        if distances[doc_id, related_id] <= max_distance
    ]
    actual = find_nearest_documents(
        vector_frame(spark, dense_vectors, scopes), max_distance, 5
    )
    actual = rows(actual, "doc_id", "rank", "related_id", "distance")
    assert [row[:3] for row in actual] == expected
    doc_ids, _, nearest_ids, actual_distances = zip(*actual)
    np.testing.assert_allclose(
        actual_distances, distances[doc_ids, nearest_ids], atol=1e-9
    )


def test_scratch_usage_is_proportional_to_input_size(spark):
    dense_vectors = mixed_vectors(6000, 999)
    with scratch_scope(spark) as scratch_dir:
        vectors_df = materialize(
            vector_frame(spark, dense_vectors, np.full(len(dense_vectors), "all"))
        )
        input_size = Location(spark, scratch_dir).size()
        assert find_nearest_documents(vectors_df, 0.5, 5).count()
        assert Location(spark, scratch_dir).size() < 6 * input_size
