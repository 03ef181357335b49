"""Test topic jobs on synthetic corpora with known ground-truth topics."""

import pytest

from tagtide.plans import topics
from tagtide.sources.inputs import read_table
from tests.brute_force import planted_titles
from tests.compare import collect_labels, rows
from tests.parallel import run_cases_concurrently
from tests.tables import day, question_text_rows, write_tables

TITLES = planted_titles([40, 30, 20])
EXPECTED_TOPIC_LABELS = [0] * 40 + [1] * 30 + [2] * 20
NEW_TITLES = [
    "group2word1 unheard",
    TITLES[45],
    None,
    *["group2word3 group2word4 newword"] * 100,
]


def write_snapshot_tables(input_dir, titles: list[str | None]) -> str:
    """Write the titles both as the default question snapshot and as question bodies."""
    documents = question_text_rows(titles, "outlook-addin")
    questions = [
        document | {"queried_tag": "outlook-addin", "snapshot_date": day(day_number)}
        for document in documents
        for day_number in (1, 3)
    ]
    return write_tables(input_dir, questions=questions, question_texts=documents)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("planted")


@pytest.fixture(scope="module")
def run(spark, root):
    """Return a lookup of results by case name. Each case writes its output to ``root / name``."""
    planted_dir = write_snapshot_tables(root / "planted", TITLES)
    old_and_new_rows = question_text_rows([*TITLES, None]) + question_text_rows(
        NEW_TITLES, first_id=1000, year=2024
    )
    mixed_dir = write_tables(root / "mixed", question_texts=old_and_new_rows)
    cases = {
        "empty corpus": (
            topics.cluster_topics,
            write_snapshot_tables(root / "none", []),
            {},
        ),
        "empty vocabulary": (
            topics.cluster_topics,
            write_snapshot_tables(root / "few", [None]),
            {},
        ),
        "chosen": (topics.choose_cluster_count, planted_dir, {"text_column": "body"}),
        "other dropped": (
            topics.refine_clusters,
            planted_dir,
            {"drop": 2, "clusters": 3, "dims": 3},
        ),
        "new": (topics.assign_new_questions, mixed_dir, {"clusters": 3}),
    }

    def run_case(name: str):
        job, input_dir, options = cases[name]
        return job(spark, input_dir, root / name, **options)

    return run_cases_concurrently(run_case, cases)


@pytest.mark.parametrize("status", ["empty corpus", "empty vocabulary"])
def test_summary_reports_empty_corpus_or_vocabulary(spark, run, root, status):
    assert rows(run(status)) == []
    assert rows(read_table(spark, root / status, topics.TOPIC_SUMMARY), "status") == [
        (status,)
    ]


def test_recovers_planted_topic_count_labels_and_terms(spark, run, root):
    assert collect_labels(run("chosen")) == EXPECTED_TOPIC_LABELS
    assert set(collect_labels(run("chosen"), "k")) == {3}
    topic_words = [[f"group{group}word{n}" for n in range(8)] for group in range(3)]
    paths = {"data_dir": root / "planted", "model_dir": root / "chosen"}
    descriptions = rows(topics.describe_clusters(spark, **paths), "cluster", "terms")
    assert [sorted(terms[:8]) for _, terms in descriptions] == topic_words
    frequent_words = rows(
        topics.cluster_word_frequencies(spark, only=0, **paths), "word"
    )
    assert [word for (word,) in frequent_words] == topic_words[0]


def test_refine_clusters_drops_specified_cluster(run):
    assert collect_labels(run("other dropped")) == [
        None if label == 2 else label for label in EXPECTED_TOPIC_LABELS
    ]


def test_assigns_new_questions_without_changing_existing_topics(run):
    clusters = collect_labels(run("new"))
    null_title_cluster = clusters[len(EXPECTED_TOPIC_LABELS)]
    assert collect_labels(run("new"), "is_new") == [False] * 91 + [True] * len(
        NEW_TITLES
    )
    assert clusters == [
        *EXPECTED_TOPIC_LABELS,
        null_title_cluster,
        2,
        1,
        null_title_cluster,
        *[2] * 100,
    ]


def test_saved_model_assigns_new_questions_without_training_data(
    spark, run, root, tmp_path
):
    new_questions_dir = write_tables(
        tmp_path, question_texts=question_text_rows(NEW_TITLES, year=2024)
    )
    assigned_df = topics.assign_new_questions(
        spark, new_questions_dir, model_dir=root / "new"
    )
    assert collect_labels(assigned_df) == collect_labels(run("new"))[-len(NEW_TITLES) :]
