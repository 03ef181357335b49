"""Test LSA components and k-means against NumPy reference implementations."""

import numpy as np
import pytest

from tagtide.operators import dense, lsa, sparse, svd
from tagtide.operators.terms import fit_transform_tfidf
from tagtide.plans import latent
from tagtide.plans.latent_sql import VALID_EMBEDDINGS
from tagtide.plans.text import read_corpus, read_rules
from tests import brute_force
from tests.brute_force import Corpus, normalize_rows
from tests.compare import rows, run_sql
from tests.parallel import CLUSTER_LIKE_SETTINGS, run_cases_concurrently
from tests.tables import question_text_rows, write_tables

DIMS, SLOTS = 12, 48

CORPORA = {
    "topical": [*brute_force.topical_titles(900), None, "", "rare"],
    "a third are copies": brute_force.topical_titles(800)
    + ["subject1word1 other3 other4"] * 400,
    "rank below dims": [
        " ".join(f"text{n}word{w}" for w in range(25)) for n in range(4)
    ]
    * 10,
    "strong axis among rare terms": [
        *brute_force.topical_titles(900),
        *[" ".join(f"rare{n}" for n in range(100))] * 18,
    ],
    "flat spectrum": [f"word{n}" for n in range(90)] * 10,
}


@pytest.fixture(scope="module")
def titles(data_dir) -> Corpus:
    return Corpus.read(data_dir)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    jobs = [
        latent.lsa_components,
        latent.lsa_vectors,
        latent.explained_variance,
        latent.topic_map,
    ]
    return run_cases_concurrently(lambda job: job(spark, data_dir), jobs)


@pytest.fixture(scope="module")
def iterated(spark, tmp_path_factory):
    """Fit each corpus with fewer slots than terms and return its input directory and components."""
    root = tmp_path_factory.mktemp("corpora")

    def fit(name: str) -> tuple:
        input_dir = write_tables(
            root / name, question_texts=question_text_rows(CORPORA[name])
        )
        return input_dir, latent.lsa_components(spark, input_dir, dims=DIMS)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(svd, "SLOTS_PER_VECTOR", (SLOTS - 12) // DIMS)
        patch.setattr(svd, "OVERSAMPLING", 12)
        return run_cases_concurrently(fit, CORPORA)


def collect_axes(components_df) -> tuple[list[str], np.ndarray, np.ndarray]:
    components_pdf = components_df.toPandas()
    loadings = components_pdf.pivot(index="term", columns="axis", values="loading")
    singular_values = components_pdf.groupby("axis")["singular_value"].first()
    return list(loadings.index), loadings.to_numpy(), singular_values.to_numpy()


def assert_leading_axes(
    corpus: Corpus, components_df, dims: int, rtol: float
) -> np.ndarray:
    terms, axes, singular_values = collect_axes(components_df)
    expected_values, _ = corpus.svd(dims)
    assert terms == corpus.terms
    np.testing.assert_allclose(axes.T @ axes, np.eye(len(expected_values)), atol=1e-8)
    np.testing.assert_allclose(
        np.linalg.norm(corpus.weights @ axes, axis=0), singular_values, atol=1e-6
    )
    np.testing.assert_allclose(singular_values, expected_values, rtol=rtol, atol=1e-6)
    assert (np.diff(singular_values) <= 0).all()
    return axes


def test_small_vocabulary_yields_exact_components_and_projections(result_of, titles):
    axes = assert_leading_axes(titles, result_of(latent.lsa_components), 200, 1e-9)
    ids, vectors = zip(*rows(result_of(latent.lsa_vectors)))
    assert list(ids) == titles.ids
    np.testing.assert_allclose(
        vectors, normalize_rows(titles.weights @ axes), atol=1e-9
    )


@pytest.mark.parametrize("name", CORPORA)
def test_iterative_svd_finds_leading_components_of_large_vocabulary(iterated, name):
    input_dir, components_df = iterated(name)
    corpus = Corpus.read(input_dir)
    assert len(corpus.terms) > SLOTS
    assert_leading_axes(corpus, components_df, DIMS, 0.03)


def test_sharded_components_are_bitwise_identical_across_partitionings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(svd, "SLOTS_PER_VECTOR", 3)
    monkeypatch.setattr(sparse, "MAX_TASK_LOAD", 2000)
    monkeypatch.setattr(dense, "ROWS_PER_SHARD", 32)
    monkeypatch.setattr(dense, "FAN_IN", 3)
    monkeypatch.setattr(sparse, "MAX_BLOCK_LOAD", 1200)
    documents = question_text_rows(CORPORA["topical"])
    forward_dir = write_tables(tmp_path / "forwards", question_texts=documents)
    reversed_dir = write_tables(tmp_path / "backwards", question_texts=documents[::-1])
    sessions = {forward_dir: spark, reversed_dir: spark.newSession()}
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        sessions[reversed_dir].conf.set(key, value)
    get_components = run_cases_concurrently(
        lambda path: latent.lsa_components(sessions[path], path, dims=DIMS), sessions
    )
    axes = assert_leading_axes(
        Corpus.read(forward_dir), get_components(forward_dir), DIMS, 0.03
    )
    assert np.array_equal(axes, collect_axes(get_components(reversed_dir))[1])


def test_fits_components_independently_per_corpus(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(svd, "SLOTS_PER_VECTOR", 1)
    documents = [
        *question_text_rows(CORPORA["topical"], "wide"),
        *question_text_rows(brute_force.planted_titles([30, 20, 20]), "narrow", 1000),
        *question_text_rows(
            [" ".join(f"word{n}" for n in range(40)), None] * 10, "few documents", 2000
        ),
        *question_text_rows(["nothing repeats"], "bare", 3000),
    ]
    input_dir = write_tables(tmp_path, question_texts=documents)
    corpora_df = read_corpus(spark, input_dir, "title", corpus="tag")
    spectrum = rows(
        lsa.fit_latent_space(corpora_df, read_rules(spark, input_dir), dims=30).spectrum
    )
    for tag, dims in {"wide": 30, "narrow": 24, "few documents": 20, "bare": 0}.items():
        corpus = Corpus.read(
            input_dir, table=f"(FROM question_texts WHERE tag = '{tag}')"
        )
        singular_values = [
            value for name, _, value, converged in spectrum if name == tag and converged
        ]
        assert len(singular_values) == dims
        np.testing.assert_allclose(
            singular_values, corpus.svd(30)[0], rtol=0.03, atol=1e-6
        )


def test_non_convergence_is_flagged_and_logged(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.setattr(svd, "OVERSAMPLING", 2)
    input_dir = write_tables(
        tmp_path, question_texts=question_text_rows(CORPORA["topical"])
    )
    fit_args = read_corpus(spark, input_dir, "title"), read_rules(spark, input_dir)
    assert set(rows(lsa.fit_latent_space(*fit_args, dims=2).spectrum, "converged")) == {
        (True,)
    }
    assert "not converged" not in caplog.text
    assert set(
        rows(lsa.fit_latent_space(*fit_args, 2, max_passes=1).spectrum, "converged")
    ) == {(False,)}
    assert "not converged in 1 passes" in caplog.text


def test_gram_product_does_not_shuffle_cached_matrix(spark, odd_dir, as_on_a_cluster):
    corpus_df = read_corpus(spark, odd_dir, "title")
    vocabulary_df, vectors_df = fit_transform_tfidf(
        corpus_df, read_rules(spark, odd_dir)
    )
    basis_df = vocabulary_df.selectExpr(
        "corpus", "term_index AS row", "array(1D) AS vector"
    )
    with sparse.TermMatrix.of(vectors_df, vocabulary_df).in_bands() as bands:
        plan = (
            bands.gram_times(basis_df)._jdf.queryExecution().executedPlan().toString()
        )
    plan_above_cache_scan = plan[: plan.index("InMemoryTableScan")]
    assert (
        "CoGroups" in plan_above_cache_scan and "Exchange" not in plan_above_cache_scan
    )


def test_empty_vocabulary_is_logged_and_returns_no_rows(spark, tmp_path, caplog):
    input_dir = write_tables(
        tmp_path, question_texts=question_text_rows(["too few", None])
    )
    assert rows(latent.lsa_vectors(spark, input_dir)) == []
    assert "Empty vocabulary" in caplog.text


def test_explained_variance(result_of, titles):
    projected = titles.weights @ titles.svd()[1]
    expected = projected.var(axis=0).cumsum() / titles.weights.var(axis=0).sum()
    result = result_of(latent.explained_variance).toPandas().sort_values("dims")
    assert list(result.dims) == list(range(1, min(200, *titles.weights.shape) + 1))
    assert set(zip(result.n_samples, result.n_features)) == {titles.weights.shape}
    np.testing.assert_allclose(result.ratio, expected, rtol=1e-6)
    assert list(result.percent) == [int(100 * ratio) for ratio in result.ratio]


def test_topic_map_is_centred_2d_pca_projection(result_of, titles):
    points = np.array(rows(result_of(latent.topic_map), "question_id", "x", "y"))[:, 1:]
    centred = titles.weights - titles.weights.mean(axis=0)
    directions = np.linalg.lstsq(centred, points)[0]
    np.testing.assert_allclose(centred @ directions, points, atol=1e-9)
    np.testing.assert_allclose(directions.T @ directions, np.eye(2), atol=1e-8)
    top_variances = np.linalg.svd(centred, compute_uv=False)[:2] ** 2 / len(centred)
    np.testing.assert_allclose(points.var(axis=0), top_variances, rtol=0.01)


@pytest.mark.parametrize("iterations", [0, 2])
def test_kmeans_with_fixed_init_runs_exact_iteration_count(spark, data_dir, iterations):
    embeddings = run_sql(f"FROM {VALID_EMBEDDINGS} ORDER BY vec_id", data_dir)
    points = normalize_rows(np.array(embeddings["vector"].to_pylist()))
    labels, distances = brute_force.lloyd(points, points[:8], iterations)
    result_df = latent.kmeans_fixed_start(spark, data_dir, iterations=iterations)
    ids, clusters, sq_distances = zip(*rows(result_df))
    assert (list(ids), list(clusters)) == (
        embeddings["vec_id"].to_pylist(),
        list(labels),
    )
    np.testing.assert_allclose(sq_distances, distances, atol=1e-9)
