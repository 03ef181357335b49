"""Exact single-machine reference models and synthetic corpora with a known structure."""

import random
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np

from tagtide.plans.text_sql import term_counts_query
from tests.compare import run_sql


@dataclass
class Corpus:
    """A dense TF-IDF matrix with one row per document id, in ascending id order."""

    ids: list
    terms: list[str]
    weights: np.ndarray

    @classmethod
    def read(
        cls, data_dir: str, column="title", table="question_texts", key="question_id"
    ):
        ids = sorted(run_sql(f"SELECT {key} FROM {table}", data_dir)[key].to_pylist())
        term_counts = run_sql(
            term_counts_query(column, key, table), data_dir
        ).to_pylist()
        doc_freq = Counter(entry["term"] for entry in term_counts)
        terms = sorted(term for term, n in doc_freq.items() if 10 <= n <= len(ids) / 2)
        doc_index, term_index = (
            {x: n for n, x in enumerate(labels)} for labels in (ids, terms)
        )
        weights = np.zeros((len(ids), len(terms)))
        for entry in term_counts:
            if entry["term"] in term_index:
                idf = 1 + np.log((1 + len(ids)) / (1 + doc_freq[entry["term"]]))
                weights[doc_index[entry[key]], term_index[entry["term"]]] = (
                    entry["tf"] * idf
                )
        return cls(ids, terms, normalize_rows(weights))

    def svd(self, dims: int = 200) -> tuple[np.ndarray, np.ndarray]:
        """Return the top singular values and their right singular vectors as columns."""
        _, singular_values, components = np.linalg.svd(
            self.weights, full_matrices=False
        )
        return singular_values[:dims], components[:dims].T

    def vectors(self, dims: int = 200) -> np.ndarray:
        return normalize_rows(self.weights @ self.svd(dims)[1])


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms >= 1e-9)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def lloyd(
    points: np.ndarray, centroids: np.ndarray, max_iter: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cluster and squared distance after up to ``max_iter`` Lloyd updates."""
    centroids = centroids.copy()
    previous_labels = None
    for _ in range(max_iter + 1):
        distances = squared_distances(points, centroids)
        labels = (distances <= distances.min(axis=1, keepdims=True) + 1e-9).argmax(
            axis=1
        )
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return labels, distances[np.arange(len(points)), labels]


def sum_squared_errors(points: np.ndarray) -> float:
    return float(((points - points.mean(axis=0)) ** 2).sum())


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged runs initialized from random distinct points."""
    distinct_points = np.unique(points.round(9), axis=0)
    rng = np.random.default_rng(0)
    return min(
        lloyd(points, rng.permutation(distinct_points)[:k], 300)[1].sum()
        for _ in range(10)
    )


def assert_good_clustering(points: np.ndarray, labels: list[int], k: int) -> None:
    """Assert that a clustering is consistently labeled, nearly converged and low in inertia.

    Identical points must share a label, clusters must be numbered by descending size, and the
    explained variance must be at least 80% of that of the best of ten k-means runs.
    """
    labels = np.array(labels)
    clusters_by_point = defaultdict(set)
    for point, label in zip(points.round(7) + 0.0, labels):
        clusters_by_point[point.tobytes()].add(label)
    assert all(len(clusters) == 1 for clusters in clusters_by_point.values())
    k = min(k, len(clusters_by_point))
    assert set(labels) == set(range(k))
    sort_keys = [
        (-(labels == label).sum(), (labels == label).argmax()) for label in range(k)
    ]
    assert sort_keys == sorted(sort_keys)

    distances = squared_distances(
        points, [points[labels == n].mean(axis=0) for n in range(k)]
    )
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    total_sse = sum_squared_errors(points)
    assert total_sse - assigned_distances.sum() >= 0.8 * (
        total_sse - best_kmeans_inertia(points, k)
    )


def planted_titles(sizes: list[int]) -> list[str]:
    """Generate groups of titles, each using six consecutive words of its group's own eight."""
    return [
        " ".join(f"group{group}word{(n + offset) % 8}" for offset in range(6))
        for group, size in enumerate(sizes)
        for n in range(size)
    ]


def topical_titles(count: int, seed: int = 0) -> list[str]:
    """Generate titles from twelve topics, with a long tail of noise words."""
    rng = random.Random(seed)

    def generate_title() -> str:
        topic = min(rng.randrange(12), rng.randrange(12))
        words = [
            f"subject{topic}word{rng.randrange(5)}" for _ in range(rng.randint(1, 4))
        ]
        return " ".join(
            words + [f"other{int(150 * rng.random() ** 2)}" for _ in range(3)]
        )

    return [generate_title() for _ in range(count)]
