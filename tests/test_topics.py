"""Topic jobs against exact vectors and brute-force k-means."""

from collections import Counter
from inspect import signature

import numpy as np
import pytest

from tagtide.plans import topics
from tagtide.plans.exports_sql import DISTINCT_TITLES
from tagtide.plans.text_sql import DAILY_VIEWS, TERM_COUNTS, term_counts_query
from tagtide.sources.inputs import read_table
from tests import brute_force
from tests.brute_force import Corpus, assert_good_clustering
from tests.compare import assert_matches_sql, collect_labels, rows, run_sql
from tests.parallel import run_cases_concurrently

DEFAULT_SNAPSHOT_SUBQUERY = """(
    SELECT question_id, min(title) AS title FROM questions
    WHERE queried_tag = 'outlook-addin'
      AND snapshot_date = (SELECT max(snapshot_date) - 2 FROM questions)
    GROUP BY question_id)"""


@pytest.fixture(scope="module")
def outputs(data_dir, tmp_path_factory):
    return tmp_path_factory.mktemp("topics")


@pytest.fixture(scope="module")
def run(spark, data_dir, outputs):
    """The result of each job with its defaults. What it stores lies under its name in outputs."""
    jobs = [
        topics.topic_drift,
        topics.refine_clusters,
        topics.elbow_curve,
        topics.refined_elbow_curve,
        first_elbow_curve,
        topics.cluster_topics,
        topics.describe_clusters,
        topics.cluster_word_frequencies,
        topics.cluster_exported_titles,
        topics.cluster_bodies,
        topics.topic_view_delta,
        topics.topics_per_tag,
        topics.assign_new_questions,
    ]

    def start(job):
        stores = "output_dir" in signature(job).parameters
        return job(spark, data_dir, *([outputs / job.__name__] if stores else []))

    return run_cases_concurrently(start, jobs)


def first_elbow_curve(spark, data_dir):
    return topics.elbow_curve(spark, data_dir, first_fit=True)


@pytest.fixture(scope="module")
def studied(data_dir) -> Corpus:
    return Corpus.read(data_dir, table=DEFAULT_SNAPSHOT_SUBQUERY)


@pytest.fixture(scope="module")
def labels(run) -> list[int]:
    """The default clusters, in the order of the ids."""
    return collect_labels(run(topics.cluster_topics))


@pytest.fixture(scope="module")
def remaining(data_dir, studied, labels) -> Corpus:
    kept = [doc_id for doc_id, label in zip(studied.ids, labels) if label != 0]
    return Corpus.read(
        data_dir,
        table=f"(FROM {DEFAULT_SNAPSHOT_SUBQUERY} WHERE question_id IN {kept})",
    )


def test_cluster_topics_fits_well_and_reports_the_fit(spark, outputs, studied, labels):
    assert_good_clustering(studied.vectors(), labels, 8)
    summary = read_table(
        spark, outputs / "cluster_topics", topics.TOPIC_SUMMARY
    ).first()
    kept = (studied.weights @ studied.svd()[1]).var(axis=0).sum() / studied.weights.var(
        0
    ).sum()
    assert (
        summary.status == "fitted"
        and summary.axes_converged
        and summary.clusters_converged
    )
    assert (summary.n_samples, summary.n_features) == studied.weights.shape
    assert summary.explained_variance == pytest.approx(kept)
    assert summary.cluster_sizes == list(np.bincount(labels))


def test_each_question_comes_with_its_least_title(run, data_dir):
    titles = run(topics.cluster_topics).drop("cluster")
    assert_matches_sql(titles, f"FROM {DEFAULT_SNAPSHOT_SUBQUERY}", data_dir)


def test_describe_clusters_refits_the_same_clusters(run, data_dir, studied, labels):
    (_, axes), vectors = studied.svd(), studied.vectors()
    titles = run_sql(
        f"FROM {DEFAULT_SNAPSHOT_SUBQUERY} ORDER BY question_id", data_dir
    )["title"].to_pylist()
    described = rows(run(topics.describe_clusters))
    assert [size for _, size, _, _ in described] == list(np.bincount(labels))
    for cluster, _, terms, examples in described:
        weights = axes @ vectors[np.equal(labels, cluster)].mean(axis=0)
        listed = [weights[studied.terms.index(term)] for term in terms]
        np.testing.assert_allclose(listed, np.sort(weights)[::-1][:10], atol=1e-8)
        assert (
            examples == [title for title, n in zip(titles, labels) if n == cluster][:10]
        )


def test_word_frequencies_of_all_topics_but_the_catch_all(
    run, data_dir, studied, labels
):
    cluster_of = dict(zip(studied.ids, labels))
    counts = [Counter() for _ in range(8)]
    for cell in run_sql(TERM_COUNTS, data_dir).to_pylist():
        counts[cluster_of.get(cell["question_id"], 0)][cell["term"]] += cell["tf"]
    assert rows(run(topics.cluster_word_frequencies)) == [
        (cluster, rank, *entry)
        for cluster in range(1, 8)
        for rank, entry in enumerate(
            sorted(counts[cluster].items(), key=lambda e: (-e[1], e)), 1
        )
        if rank <= 25
    ]


def test_refining_fits_anew_without_the_catch_all(
    spark, run, outputs, remaining, labels
):
    assert collect_labels(run(topics.refine_clusters), "first_cluster") == labels
    second = collect_labels(run(topics.refine_clusters))
    assert [label is None for label in second] == [label == 0 for label in labels]
    second = [label for label in second if label is not None]
    assert_good_clustering(remaining.vectors(), second, 7)
    described = read_table(
        spark, outputs / "refine_clusters", topics.TOPIC_DESCRIPTIONS
    )
    assert rows(described, "cluster", "size") == list(enumerate(np.bincount(second)))


@pytest.mark.parametrize(
    "job", [first_elbow_curve, topics.elbow_curve, topics.refined_elbow_curve]
)
def test_error_curves(run, studied, remaining, job):
    curve = dict(rows(run(job)))
    vectors = (studied if job is first_elbow_curve else remaining).vectors()
    total = brute_force.sum_squared_errors(vectors)
    assert list(curve) == list(range(1, 20))
    assert curve[1] == pytest.approx(total)
    assert all(0 <= sse <= curve[1] for sse in curve.values())
    for k in (4, 10, 19):
        best_drop = total - brute_force.best_kmeans_inertia(vectors, k)
        assert total - curve[k] == pytest.approx(best_drop, rel=0.2)


def test_drift_compares_two_refined_fits(run, data_dir):
    drift = run(topics.topic_drift).collect()
    later = dict(rows(run(topics.refine_clusters).fillna(-1), "question_id", "cluster"))
    assert {
        row.question_id: row.new_topic for row in drift if row.new_topic is not None
    } == later
    earlier = DEFAULT_SNAPSHOT_SUBQUERY.replace("- 2", "- 9")
    if not Corpus.read(data_dir, table=earlier).terms:
        assert {(row.old_topic, row.saved_topic, row.continues) for row in drift} == {
            (None,) * 3
        }
        return
    old_ids, same_ids = (
        set(run_sql(statement, data_dir)["question_id"].to_pylist())
        for statement in (
            f"FROM {earlier}",
            f"{earlier} INTERSECT {DEFAULT_SNAPSHOT_SUBQUERY}",
        )
    )
    assert {row.question_id for row in drift if row.old_topic is not None} == old_ids
    assert {
        row.question_id for row in drift if row.saved_topic is not None
    } == later.keys()
    assert all(
        row.saved_topic == row.old_topic for row in drift if row.question_id in same_ids
    )
    shared = Counter((row.new_topic, row.old_topic) for row in drift)
    for row in drift:
        count, old = min((-shared[row.new_topic, old], old) for old in range(7))
        assert row.continues == (
            old if count and row.new_topic not in (None, -1) else None
        )


def test_new_titles_lie_nearest_the_mean_of_their_old_cluster(run, data_dir):
    old = Corpus.read(
        data_dir, table="(FROM question_texts WHERE epoch(created_at) < 1704067200)"
    )
    result = rows(run(topics.assign_new_questions))
    clusters = [cluster for _, is_new, cluster in result if not is_new]
    assert_good_clustering(old.vectors(), clusters, 8)
    new = {doc_id: cluster for doc_id, is_new, cluster in result if is_new}
    idf = 1 + np.log((1 + len(old.ids)) / (1 + (old.weights > 0).sum(axis=0)))
    counts = np.zeros((len(new), len(old.terms)))
    for cell in run_sql(
        term_counts_query("title", "question_id"), data_dir
    ).to_pylist():
        if cell["question_id"] in new and cell["term"] in old.terms:
            counts[
                list(new).index(cell["question_id"]), old.terms.index(cell["term"])
            ] = cell["tf"]
    vectors = old.vectors()
    points = brute_force.normalize_rows(counts * idf @ old.svd()[1])
    means = [vectors[np.equal(clusters, n)].mean(axis=0) for n in range(8)]
    nearest = brute_force.squared_distances(points, means).argmin(axis=1)
    assert np.equal(nearest, list(new.values())).sum() >= 0.9 * len(new)


def test_cluster_exported_titles(spark, run, data_dir, outputs):
    result = rows(run(topics.cluster_exported_titles), "doc_id", "title", "cluster")
    titles = f"(SELECT row_number() OVER (ORDER BY doc_id, title) AS n, * FROM ({DISTINCT_TITLES}))"
    vectors = Corpus.read(data_dir, table=titles, key="n").vectors()
    assert_good_clustering(vectors, [cluster for _, _, cluster in result], 8)
    described = read_table(
        spark, outputs / "cluster_exported_titles", topics.TOPIC_DESCRIPTIONS
    )
    assert described.count() == 8


def test_body_topics_and_their_view_deltas(run, data_dir):
    bodies = Corpus.read(data_dir, "body")
    clusters = collect_labels(run(topics.cluster_bodies))
    assert_good_clustering(bodies.vectors(), clusters, 8)
    deltas = f"""
        WITH daily AS ({DAILY_VIEWS}),
        members AS (SELECT unnest({bodies.ids}) AS question_id, unnest({clusters}) AS cluster)
        SELECT cluster, a.snapshot_date, count(*), sum(b.views - a.views)::BIGINT
        FROM members JOIN daily a USING (question_id) JOIN daily b USING (question_id)
        WHERE b.snapshot_date = a.snapshot_date + 1 AND b.views - a.views IS NOT NULL
        GROUP BY ALL ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(deltas, data_dir).to_pylist()]
    assert rows(run(topics.topic_view_delta)) == expected


def test_topics_per_tag(run, data_dir):
    result = rows(run(topics.topics_per_tag))
    assert len(result) == len(
        run_sql("SELECT question_id FROM question_texts", data_dir)
    )
    for tag in {row[1] for row in result}:
        corpus = Corpus.read(
            data_dir, table=f"(FROM question_texts WHERE tag = '{tag}')"
        )
        ids, _, features, clusters = zip(*(row for row in result if row[1] == tag))
        assert (list(ids), set(features)) == (corpus.ids, {len(corpus.terms)})
        if corpus.terms:
            assert_good_clustering(corpus.vectors(), clusters, 8)
        else:
            assert set(clusters) == {None}
