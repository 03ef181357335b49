"""Tests for query plan and scratch storage properties that matter on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from tagtide import execution
from tagtide.execution import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    get_shared_dir,
)
from tagtide.operators import terms
from tagtide.operators.components import connected_components
from tagtide.operators.snapshots import filter_by_snapshot_dates
from tagtide.operators.trends import compute_view_deltas, views_by_tag
from tagtide.plans import community, text, trends
from tagtide.schemas import QUESTIONS
from tagtide.sources.inputs import read_table
from tagtide.sources.tables import store
from tests.executed import capture_executed_plans
from tests.tables import day


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_daily_metric_scans_once_with_partition_and_column_pruning(
    spark, odd_dir, out, capsys
):
    stored_df = store(read_table(spark, odd_dir, QUESTIONS), out, QUESTIONS)
    plan = explain_plan(
        compute_view_deltas(
            views_by_tag(filter_by_snapshot_dates(stored_df, day(1), day(2)))
        ),
        capsys,
    )
    assert re.search(
        r"PartitionFilters: \[snapshot_date#\d+ IN \(2024-01-01,2024-01-02\)", plan
    )
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<view_count:bigint,queried_tag:string>"
    ]


@pytest.mark.parametrize(
    "job",
    [trends.trending_questions, community.top_answerers, text.tag_word_frequencies],
)
def test_top_n_jobs_limit_before_shuffle_and_stay_in_jvm(
    spark, odd_dir, monkeypatch, capsys, job
):
    # Disable lineage truncation so the whole job appears in one plan.
    monkeypatch.setattr("tagtide.operators.trends.materialize", lambda df: df)
    plan = explain_plan(job(spark, odd_dir), capsys)
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_each_text_is_tokenized_once(spark, odd_dir, capsys):
    assert (
        explain_plan(text.term_counts(spark, odd_dir), capsys).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_term_joins_avoid_constant_keys_and_filter_stop_words_first(
    spark, odd_dir, as_on_a_cluster
):
    rules = text.read_rules(spark, odd_dir)
    term_bags_df = materialize(
        terms.build_term_bags(text.read_corpus(spark, odd_dir, "title"), rules)
    )
    vocabulary_df = terms.build_vocabulary(term_bags_df, rules)
    (plan,) = capture_executed_plans(spark, vocabulary_df.collect)
    assert "SortMergeJoin" not in plan and not re.search(
        r"partitioning\(corpus#\d+, \d+\)", plan
    )
    weights_df = terms.tfidf(term_bags_df, rules, materialize(vocabulary_df))
    optimized_plan = weights_df._jdf.queryExecution().optimizedPlan().toString()
    join_types = re.findall("Join (LeftAnti|Inner)", optimized_plan)
    assert join_types == ["Inner", "LeftAnti"]


def test_connected_components_cleans_up_intermediate_results(spark):
    with scratch_scope(spark) as scratch_dir:
        connected_components(spark.range(20).selectExpr("id AS a", "id + 1 AS b"))
        assert len(list(Path(scratch_dir).iterdir())) == 1


def test_join_side_is_broadcast_only_within_threshold(
    spark, monkeypatch, capsys, as_on_a_cluster
):
    def is_broadcast(df) -> bool:
        return "Broadcast" in explain_plan(
            spark.range(9).join(broadcast_if_small(df), "id"), capsys
        )

    monkeypatch.setattr(execution, "BROADCAST_FILE_BYTES", 20_000)
    assert is_broadcast(materialize(spark.range(10)))
    assert not is_broadcast(materialize(spark.range(100_000)))
    assert not is_broadcast(spark.range(10**12))
    monkeypatch.setattr(execution, "BROADCAST_ROWS", 1000)
    assert is_broadcast(materialize(spark.range(1000)))
    assert not is_broadcast(materialize(spark.range(1001)))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    def get_first_file(df) -> Path:
        return Path.from_uri(df.inputFiles()[0])

    outer_file = get_first_file(materialize(spark.range(3)))
    with scratch_scope(spark):
        inner_file = get_first_file(materialize(spark.range(3)))
        assert inner_file.exists() and inner_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not inner_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
