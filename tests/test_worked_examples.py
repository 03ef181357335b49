"""Tests for history, trend and community jobs on small inputs with hand-computed results."""

import pytest

from tagtide.cli import find_jobs
from tests.compare import rows
from tests.parallel import run_cases_concurrently
from tests.tables import (
    single_column_rows,
    day,
    fetches,
    page,
    question_text_rows,
    write_tables,
)


def questions(*values: tuple) -> list[dict]:
    """Build rows from (tag, day number, ID, views, title, last activity date); omitted fields are null."""
    columns = "question_id", "view_count", "title", "last_activity_date"
    return [
        {
            "queried_tag": tag,
            "snapshot_date": day(day_number),
            **dict(zip(columns, rest)),
        }
        for tag, day_number, *rest in values
    ]


def answers(*values: tuple) -> list[dict]:
    """Build rows for tag 'a' from (day number, question ID, author, creation time in epoch seconds)."""
    columns = "question_id", "owner_display_name", "creation_date"
    return [
        {
            "queried_tag": "a",
            "snapshot_date": day(day_number),
            "post_id": 1,
            **dict(zip(columns, rest)),
        }
        for day_number, *rest in values
    ]


CREATED_AT_EPOCH = int(question_text_rows([""])[0]["created_at"].timestamp())

CASES = {
    "snapshot_audit": (
        {
            "questions": questions(("a", 1, 1, 5), ("a", 1, 1), ("a", 3, 2, 5)),
            "answers": answers((4, 1), (4, 1)),
            "watchlist": single_column_rows("tag", ["a", "a"]),
        },
        [
            ("a", day(1), 2, 1, 1, 0, 0, False),
            ("a", day(2), 0, 0, 0, 0, 0, True),
            ("a", day(3), 1, 0, 0, 0, 0, False),
            ("a", day(4), 0, 0, 0, 2, 1, False),
        ],
    ),
    "question_changes": (
        {
            "questions": questions(
                *[
                    ("a", 1, n, 0, title)
                    for n, title in [(1, "same"), (2, "old"), (3, "gone")]
                ],
                *[
                    ("a", 5, n, 0, title)
                    for n, title in [(1, "same"), (1, "z"), (2, None)]
                ],
                ("a", 5, 4, 0, "new"),
            )
        },
        [
            ("a", day(5), 2, day(1), "retitled", "old", None),
            ("a", day(5), 3, day(1), "removed", "gone", None),
            ("a", day(5), 4, day(1), "added", None, "new"),
        ],
    ),
    "question_title_history": (
        {
            "questions": questions(
                *[
                    ("a", n, 1, 0, title)
                    for n, title in [(1, "x"), (2, None), (4, "x"), (5, "z")]
                ],
                ("b", 5, 1, 0, "y"),
                ("b", 9, 1, 0, "x"),
            )
        },
        [
            (1, 1, "x", day(1), day(5), 2),
            (1, 2, "y", day(5), day(9), 1),
            (1, 3, "x", day(9), None, 1),
        ],
    ),
    "repair_doubled_snapshots": (
        {
            "questions": questions(
                ("a", 1, 1, None, "no views", day(9)),
                ("a", 1, 1, 7, "less active", day(1)),
                ("a", 1, 1, 7, "winner", day(2)),
                ("b", 1, 1, 3, None),
                ("b", 1, 1, 3, "titled"),
            )
        },
        [
            (day(1), "a", 1, "winner", 7, None, None, day(2), 3),
            (day(1), "b", 1, "titled", 3, None, None, None, 2),
        ],
    ),
    "view_delta_breakdown": (
        {
            "questions": questions(
                *[("a", 1, 1, 10), ("a", 1, 2, 40), ("a", 2, 1, 6), ("a", 2, 1, 6)],
                *[("a", 2, 3, 5), ("a", 2, 4), ("a", 4, 1, 99)],
            ),
            "watchlist": single_column_rows("tag", ["a"]),
        },
        [("a", day(1), 5, 40, 2, -33)],
    ),
    "tag_growth_ranking": (
        {
            "questions": questions(
                *[("a", 1, 1, 10), ("a", 1, 2, 10), ("a", 8, 1, 15), ("a", 8, 1, 12)],
                *[("b", 1, 1, 10), ("b", 8, 1, 30), ("c", 1, 1), ("c", 8, 1, 5)],
            ),
            "watchlist": single_column_rows("tag", "abc"),
        },
        [
            ("a", day(8), 1, 15, -1, -5, -25.0, 2),
            ("b", day(8), 1, 30, 0, 20, 200.0, 1),
            ("c", day(8), 1, 5, 0, 5, None, 3),
        ],
    ),
    "tag_overlap": (
        {
            "questions": questions(
                *[("a", 1, n) for n in (1, 2, 2, 3)],
                ("B", 1, 3),
                ("B", 1, 4),
                ("c", 2, 1),
            )
        },
        [(day(1), "B", "a", 1, 2, 3, 0.25)],
    ),
    "answer_coverage": (
        {
            "questions": questions(
                *[("a", 1, n) for n in (1, 2, 3, 4, 5, 6, 6)], ("a", 2, 1)
            ),
            "answers": answers(
                *[(1, 1, None), (1, 2, "ann"), (1, 2, None), (1, 3, "Pat")],
                *[(1, 4, "ann"), (1, 4, "ACME bot"), (1, 99, "ann")],
            ),
            "staff_roster": single_column_rows("display_name", ["Pat"]),
        },
        [("a", day(1), 6, 2, 1, 1, 1, 1)],
    ),
    "first_answer_delay": (
        {
            "question_texts": question_text_rows(["", "", ""], "t"),
            "answers": answers(
                *[(1, 1, "ann", CREATED_AT_EPOCH + delay) for delay in (-5, 10, 50)],
                *[
                    (1, 2, "bo", CREATED_AT_EPOCH + 20),
                    (1, 2, None, CREATED_AT_EPOCH),
                    (1, 3, "bo", CREATED_AT_EPOCH + 300),
                ],
                (1, 3, "ACME", CREATED_AT_EPOCH),
            ),
        },
        [("t", "community", 3, 20, 300), ("t", "staff", 1, 0, 0)],
    ),
    "answerer_turnover": (
        {
            "answers": answers(
                *[(1, 1, name) for name in ("ann", "bo", "ACME")],
                *[(8, 1, name) for name in ("ann", "ann", "Bo", "cy", None)],
                (15, 1, "ACME"),
                (16, 1, "ann"),
            )
        },
        [("a", day(8), 2, 1, 1), ("a", day(15), 0, 0, 3)],
    ),
    "corpus_shapes": (
        {
            "questions": questions(
                *[("a", 1, n, 0, "half most") for n in range(1, 11)],
                *[("a", 1, n, 0, "most rare") for n in range(11, 20)],
                *[("a", 1, 0), ("a", 1, 0), ("a", 2, 5, 0, "half most")],
            )
        },
        [("a", day(1), 20, 1, 10, 0, None), ("a", day(2), 1, 0, 1, 5, "half most")],
    ),
    "infer_item_schema": (
        {
            "question_pages": 2
            * fetches(
                (
                    1,
                    "a",
                    1,
                    1,
                    page([{"n": 1, "x": 1, "o": {"b": True}}, {"n": 2, "x": 0.5}]),
                ),
                (
                    1,
                    "a",
                    1,
                    9,
                    page([{"n": None, "o": {}, "l": [], "m": 1}, {"m": "1"}]),
                ),
                (1, "a", 1, 2, None),
            )
        },
        [
            ("questions", day(1), "l", "array", 1, 3),
            ("questions", day(1), "m", "string", 2, 2),
            ("questions", day(1), "n", "bigint", 2, 2),
            ("questions", day(1), "o.b", "boolean", 1, 3),
            ("questions", day(1), "x", "double", 2, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def result_of(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")
    jobs = find_jobs()

    def run_job(name: str) -> list[tuple]:
        return rows(jobs[name](spark, write_tables(root / name, **CASES[name][0])))

    return run_cases_concurrently(run_job, CASES)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(result_of, name):
    assert result_of(name) == CASES[name][1]
