"""Tests for the tables that ingestion jobs write on initial and subsequent runs."""

import os
from pathlib import Path

import pytest

from tagtide.feeds import EXCERPT_FEED, QUESTION_FEED
from tagtide.plans import daily, history, ingestion
from tagtide.plans.community import COMMUNITY_SHARE, community_share_backfill
from tagtide.plans.daily_sql import DAILY_RUN
from tagtide.plans.history_sql import UPSERT_CURRENT_QUESTIONS
from tagtide.plans.ingestion_sql import INGEST_ANSWERS, INGEST_QUESTIONS, merged_history
from tagtide.plans.trends import QUESTION_DELTA, VIEW_DELTA, daily_view_delta
from tagtide.schemas import ANSWERS, QUESTIONS
from tagtide.sources.inputs import read_table
from tagtide.sources.tables import Table
from tests.compare import assert_matches_sql, rows, run_sql
from tests.executed import capture_executed_plans
from tests.tables import single_column_rows, day, fetches, page, to_arrow, write_tables


def test_incomplete_crawl_is_quarantined_until_complete(spark, tmp_path, out):
    def make_payload(*ids: int, has_more: bool = False) -> str:
        return page([{"question_id": n} for n in ids], has_more)

    def ingest(dir_name: str, pages: list[dict]) -> tuple[list, list]:
        data_dir = write_tables(tmp_path / dir_name, question_pages=pages + pages)
        stored_df = ingestion.ingest_questions(spark, data_dir, out)
        quarantine_df = read_table(spark, out, ingestion.quarantine_of(QUESTION_FEED))
        return rows(stored_df, "queried_tag", "question_id"), rows(
            quarantine_df, "fetch_id", "reason"
        )

    pages = fetches(
        (1, "whole", 1, 1, make_payload(9)),
        (1, "whole", 1, 1, make_payload(1, 1)),
        (1, "whole", 1, 2, make_payload(9)),
        (2, "failed", 1, 1, make_payload(2, has_more=True)),
        (2, "failed", 1, 2, None),
        (3, "gap", 2, 2, make_payload(4)),
    )
    failed = [(4, "page 2 has no good fetch"), (5, "page 2 has no good fetch")]
    incomplete = [(6, "page 1 was never fetched")]
    assert ingest("first", pages) == ([("whole", 1)] * 2, failed + incomplete)
    pages += fetches((3, "gap", 2, 1, make_payload(3, has_more=True)), first_id=7)
    assert ingest("second", pages) == (
        [("gap", 3), ("gap", 4), *[("whole", 1)] * 2],
        failed,
    )


def test_since_filters_crawls_by_snapshot_date(spark, odd_dir):
    expected_sql = f"FROM ({INGEST_ANSWERS}) WHERE snapshot_date >= '{day(10)}'"
    assert_matches_sql(
        ingestion.ingest_answers(spark, odd_dir, since=day(10)), expected_sql, odd_dir
    )


def test_repeated_append_duplicates_batch_but_not_history(spark, odd_dir, out):
    for _ in range(2):
        counts_df = ingestion.append_answer_snapshots(
            spark, odd_dir, out, table="Appended_Answers"
        )
    history_count, batch_count = (
        len(run_sql(query, odd_dir)) for query in ("FROM answers", INGEST_ANSWERS)
    )
    assert (
        sum(n for (n,) in rows(counts_df, "row_count"))
        == history_count + 2 * batch_count
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(Table, "_publish"), (daily, "record_question_delta")]
)
def test_daily_run_recovers_after_interruption(
    spark, odd_dir, out, monkeypatch, owner, step
):
    def interrupt(*_):
        raise InterruptedError

    inputs_before = {path: path.read_bytes() for path in Path(odd_dir).iterdir()}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, interrupt)
        daily.daily_run(spark, odd_dir, out)

    assert_matches_sql(daily.daily_run(spark, odd_dir, out), DAILY_RUN, odd_dir)
    for spec, ingest_sql in ((QUESTIONS, INGEST_QUESTIONS), (ANSWERS, INGEST_ANSWERS)):
        merged_sql = merged_history(spec.name, ingest_sql)
        assert_matches_sql(read_table(spark, out, spec), merged_sql, odd_dir)
    quarantine_specs = map(ingestion.quarantine_of, (QUESTION_FEED, EXCERPT_FEED))
    for spec in (VIEW_DELTA, QUESTION_DELTA, COMMUNITY_SHARE, *quarantine_specs):
        assert not read_table(spark, out, spec).isEmpty()
    assert inputs_before == {
        path: path.read_bytes() for path in Path(odd_dir).iterdir()
    }


def test_each_payload_is_parsed_once(spark, odd_dir):
    plans = capture_executed_plans(
        spark, lambda: ingestion.ingest_questions(spark, odd_dir).collect()
    )
    assert sum("from_json" in plan for plan in plans) == 1
    assert all(
        line.count("from_json") <= 1 for plan in plans for line in plan.splitlines()
    )


def test_daily_run_preserves_community_rows_for_unwatched_tags(spark, tmp_path, out):
    answers = [
        {"queried_tag": tag, "snapshot_date": day(1)} for tag in ("watched", "other")
    ]
    data_dir = write_tables(
        tmp_path / "in",
        answers=answers,
        watchlist=single_column_rows("tag", ["watched"]),
    )
    community_share_backfill(spark, data_dir, out)
    daily.daily_run(spark, data_dir, out)
    assert rows(read_table(spark, out, COMMUNITY_SHARE), "tag") == [
        ("other",),
        ("watched",),
    ]


def test_input_history_changes_apply_only_to_uncrawled_snapshots(spark, tmp_path, out):
    def load(copies: int, pages: list[dict]) -> list[tuple]:
        snapshots = [
            {"queried_tag": tag, "snapshot_date": day(1)}
            for tag in ("crawled", "given")
        ]
        data_dir = write_tables(
            tmp_path / "in", questions=snapshots * copies, question_pages=pages
        )
        counts_df = ingestion.replace_question_snapshots(spark, data_dir, out)
        return rows(counts_df, "queried_tag", "action", "row_count")

    crawl_pages = fetches((1, "crawled", 1, 1, page([{"question_id": 1}] * 5)))
    assert load(1, crawl_pages) == [("crawled", "replaced", 5), ("given", "kept", 1)]
    assert load(2, []) == [("crawled", "replaced", 5), ("given", "kept", 2)]


def test_incremental_daily_run_reads_only_new_crawls_and_compared_partitions(
    spark, tmp_path
):
    def append_pages(*daily_views: tuple[int, int]) -> None:
        pages = [
            (n, "tag", n, 1, page([{"view_count": views}])) for n, views in daily_views
        ]
        pages_df = spark.createDataFrame(to_arrow("question_pages", fetches(*pages)))
        Table(spark, data_dir, QUESTION_FEED.pages).append(pages_df)

    def corrupt_files(pattern: str) -> None:
        """Overwrite matching files with zeros, preserving their size and timestamps."""
        for file in tmp_path.glob(pattern):
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    data_dir = write_tables(tmp_path, watchlist=single_column_rows("tag", ["tag"]))
    for name in ("questions", "answers", "question_pages"):
        (tmp_path / f"{name}.parquet").unlink()
    append_pages((1, 1), (2, 10))
    assert rows(daily.daily_run(spark, data_dir, data_dir), "view_delta") == [(9,)]
    append_pages((3, 100))
    corrupt_files("question_pages.parquet/*-0[12]/*.parquet")
    assert rows(daily.daily_run(spark, data_dir, data_dir), "view_delta") == [(90,)]
    append_pages((4, 1000), (-5, 7))
    corrupt_files("questions.parquet/*-0[12]/*.parquet")
    assert rows(daily.daily_run(spark, data_dir, data_dir), "view_delta") == [(900,)]
    assert rows(Table(spark, data_dir, QUESTIONS).read([day(-5)]), "view_count") == [
        (7,)
    ]
    assert rows(daily_view_delta(spark, data_dir), "delta") == [(900,)]


def test_upsert_current_questions_is_order_independent(spark, odd_dir, out):
    for day_number in (9, 10, 1, 8, 3, 10, 2):
        current_df = history.upsert_current_questions(
            spark, odd_dir, out, day=day(day_number)
        )
    assert_matches_sql(current_df, UPSERT_CURRENT_QUESTIONS, odd_dir)
