"""Tests for upserting crawled questions into the text corpus."""

import pytest

from tagtide.plans.corpus import UNDATED_QUESTIONS, refresh_question_texts
from tagtide.plans.text import term_counts
from tagtide.sources.inputs import read_table
from tests.compare import rows
from tests.tables import fetches, page, question_text_rows, write_tables


def test_refresh_upserts_questions_and_quarantines_undated_rows(spark, tmp_path, out):
    latest_items = [
        {"question_id": 1, "title": "first edit", "score": 1},
        {"question_id": 1, "body": "", "tags": ["ignored"], "creation_date": 5},
        {"question_id": 2, "title": None, "body": {"not": "a string"}, "score": "many"},
        {
            "question_id": 4,
            "body": "fresh",
            "tags": ["first", "x"],
            "creation_date": 7,
            "score": 3,
        },
        {"question_id": 5, "body": 5, "tags": [1, "x"], "creation_date": -1},
        {"question_id": 6, "title": "undated", "creation_date": 2**62},
        {"title": "no id", "creation_date": 1},
    ]
    late_arrivals = [{"question_id": 2, "title": "from an older day"}]
    pages = fetches(
        (1, "asked", 2, 1, page(latest_items)), (2, "asked", 1, 1, page(late_arrivals))
    )
    existing_rows = question_text_rows(["one", "two", None])
    data_dir = write_tables(
        tmp_path / "in", question_pages=pages * 2, question_texts=existing_rows
    )
    for _ in range(2):
        corpus_df = refresh_question_texts(
            spark, data_dir, out, extra_fields={"score": "int"}
        )
    created_epoch = int(existing_rows[0]["created_at"].timestamp())
    columns = (
        "question_id",
        "tag",
        "unix_seconds(created_at)",
        "title",
        "body",
        "score",
        "action",
    )
    assert rows(corpus_df.selectExpr(*columns)) == [
        (1, "tag", created_epoch, "one", "", None, "updated"),
        (2, "tag", created_epoch, "two", "two", None, "kept"),
        (3, "tag", created_epoch, None, None, None, "kept"),
        (4, "first", 7, None, "fresh", 3, "added"),
        (5, "asked", -1, None, None, None, "added"),
    ]
    assert rows(read_table(spark, out, UNDATED_QUESTIONS), "question_id") == [(6,)]
    assert rows(term_counts(spark, out)) == [(4, "fresh", 1)]
    with pytest.raises(ValueError, match="folder other than"):
        refresh_question_texts(spark, data_dir, data_dir)
