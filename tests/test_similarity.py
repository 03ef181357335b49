"""Test pruned similarity searches against brute force, with low limits to cover every code path."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tagtide import execution
from tagtide.execution import materialize
from tagtide.operators import joins, pair_search
from tagtide.operators.components import connected_components
from tagtide.operators.similarity import Copies
from tagtide.plans import similarity as jobs
from tagtide.plans import similarity_sql
from tests.brute_force import normalize_rows
from tests.compare import assert_same_table, rows, run_sql
from tests.executed import capture_executed_plans
from tests.parallel import run_cases_concurrently
from tests.tables import question_text_rows, write_tables

SIMILARITY_JOB_QUERIES = {
    jobs.cosine_distances: similarity_sql.COSINE_DISTANCES,
    jobs.duplicate_question_groups: similarity_sql.DUPLICATE_QUESTION_GROUPS,
    jobs.approx_related_questions: similarity_sql.RELATED_QUESTIONS,
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write short and long titles with a small vocabulary, repeated words and many (near) duplicates."""
    rng = random.Random(3)
    words = [f"word{n}" for n in range(30)]
    short_titles = [
        " ".join(rng.choices(words[:12], k=rng.randint(1, 5))) for _ in range(260)
    ]
    long_titles = [" ".join(rng.sample(words[8:], 19)) for _ in range(40)]
    near_duplicates = [
        f"word20 word21 word22 word23 word24 {title}" for title in short_titles[:70]
    ]
    titles = [
        *short_titles,
        *long_titles,
        *near_duplicates,
        *["word28 word29"] * 60,
        *[None, "unheard"] * 4,
    ]
    rng.shuffle(titles)
    documents = [
        row | {"tag": rng.choice("aaab")} for row in question_text_rows(titles)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), question_texts=documents)


@pytest.fixture(scope="module")
def searched(spark, crowded_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pair_search, "CROWD", 4)
        patch.setattr(joins, "TILE", 8)
        return run_cases_concurrently(
            lambda job: job(spark, crowded_dir).toArrow(), SIMILARITY_JOB_QUERIES
        )


@pytest.mark.parametrize("job", SIMILARITY_JOB_QUERIES)
def test_bucket_splitting_and_tiling_preserve_results(searched, crowded_dir, job):
    assert_same_table(searched(job), run_sql(SIMILARITY_JOB_QUERIES[job], crowded_dir))


def test_linking_near_duplicates_scales_linearly(spark, monkeypatch):
    def spy_materialize(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    num_vectors, row_counts = 600, []
    monkeypatch.setattr(pair_search, "materialize", spy_materialize)
    near_duplicate_terms_expr = "array(0L, 1L, 2L, 3L, 4L, 5L, 6L, id + 7) AS terms"
    vectors_df = spark.range(num_vectors).selectExpr(
        "id",
        "'all' AS scope",
        near_duplicate_terms_expr,
        "array_repeat(sqrt(1/8), 8) weights",
    )
    pairs_df = pair_search.find_similar_pairs(vectors_df, 0.5, leaders=1)
    assert rows(pairs_df, "a", "b") == [
        (0, other_id) for other_id in range(1, num_vectors)
    ]
    # At each level, a single chain of splits indexes a vector under its remaining terms and in a
    # terminal bucket. Splitting every oversized bucket would index it under nearly all 2**8 subsets.
    assert sum(row_counts) <= num_vectors * sum(
        remaining + 1 for remaining in range(1, 9)
    )


@pytest.mark.parametrize(("length", "vocabulary"), [(24, 60), (4, 14)])
def test_no_pair_is_scored_twice(spark, monkeypatch, length, vocabulary):
    """Long vectors over a small vocabulary share most buckets but cost no more than a cross join."""

    def spy_on(join_func):
        def wrapper(*args):
            joined_dfs.append(join_func(*args))
            return joined_dfs[-1]

        return wrapper

    num_vectors = 500
    joined_dfs = []
    rng = np.random.default_rng(0)
    monkeypatch.setattr(pair_search, "CROWD", 16)
    for name in ("bounded_join", "tiled_join"):
        monkeypatch.setattr(pair_search, name, spy_on(getattr(joins, name)))
    terms = np.sort(
        [rng.choice(vocabulary, length, replace=False) for _ in range(num_vectors)]
    )
    weights = normalize_rows(rng.uniform(1, 2, terms.shape))
    columns = {
        "id": range(num_vectors),
        "scope": ["all"] * num_vectors,
        "terms": [*terms],
        "weights": [*weights],
    }
    candidate_pairs = rows(
        pair_search.find_candidate_pairs(spark.createDataFrame(pa.table(columns)), 0.5)
    )
    dense_vectors = np.zeros((num_vectors, vocabulary))
    np.put_along_axis(dense_vectors, terms, weights, axis=1)
    assert len(candidate_pairs) == len(set(candidate_pairs))
    assert set(candidate_pairs) >= set(
        zip(*np.nonzero(np.triu(dense_vectors @ dense_vectors.T, 1) >= 0.5))
    )
    assert sum(pairs_df.count() for pairs_df in joined_dfs) <= num_vectors**2


def test_skew_join_handles_heavily_duplicated_title_and_star_graph(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_FILE_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )
    ids_df = spark.range(1, 20_000, numPartitions=8)
    title_columns = (
        "id AS doc_id",
        "'all' AS scope",
        "array(1L) AS terms",
        "array(1D) AS weights",
    )
    duplicates_df = materialize(ids_df.selectExpr(*title_columns))
    star_edges_df = ids_df.selectExpr("id AS a", "2L AS b")
    for action in (
        lambda: Copies.of(duplicates_df),
        lambda: connected_components(star_edges_df),
    ):
        assert any(
            "skew=true" in plan for plan in capture_executed_plans(spark, action)
        )


def test_connected_components_of_long_chain_and_large_star(spark):
    nodes = list(range(-100, 500))
    random.Random(0).shuffle(nodes)
    chain = nodes[:300]
    star = nodes[300:598]
    pair = nodes[598:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    edges_df = spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
    expected = [
        (node, min(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert rows(connected_components(edges_df)) == sorted(
        row for row in expected if row[0] != row[1]
    )


def test_tiled_join_distributes_hot_key_and_preserves_all_pairs(
    spark, monkeypatch, as_on_a_cluster
):
    monkeypatch.setattr(joins, "TILE", 10)
    left_df = spark.range(130).selectExpr("if(id < 100, 0, id % 3) AS key", "id AS x")
    right_df = spark.range(90).selectExpr(
        "if(id < 60, 0, id % 2 * 4 + 1) AS key", "id AS y"
    )
    joined_df = joins.tiled_join(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    hot_key_partitions_df = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).filter("key = 0")
    assert len(set(rows(hot_key_partitions_df))) == 3
