"""Streams end with the same table for any arrival order, batching, stop and replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagtide.sources.inputs import read_table
from tagtide.streaming import (
    answerers,
    answerers_sql,
    ingestion,
    ingestion_sql,
    metrics,
    metrics_sql,
)
from tests import tables
from tests.compare import assert_matches_sql, rows, run_sql
from tests.parallel import run_cases_concurrently
from tests.tables import fetches, page

FEEDS = ["question_pages", "excerpt_pages", "top_tag_responses"]

# Each job, the tables that it reads as streams, and its final table.
STREAMING_JOBS = {
    ingestion.stream_ingest_questions: (
        ["question_pages"],
        ingestion_sql.CRAWLED_QUESTIONS,
    ),
    ingestion.stream_upsert_answers: (["excerpt_pages"], ingestion_sql.CURRENT_ANSWERS),
    metrics.stream_view_delta: (["questions"], metrics_sql.VIEW_DELTAS),
    metrics.stream_community_share: (["answers"], metrics_sql.COMMUNITY_SHARES),
    metrics.stream_request_usage: (FEEDS, metrics_sql.REQUEST_USAGE),
    answerers.stream_new_answerers: (["answers"], answerers_sql.ANSWERER_REGISTER),
    answerers.stream_expertise: (["top_tag_responses"], answerers_sql.TAG_HISTOGRAM),
}


def land(folder: Path, name: str, batch: list[dict]) -> None:
    table = folder / f"{name}.parquet"
    table.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        tables.to_arrow(name, batch), table / f"{len(list(table.iterdir()))}.parquet"
    )


def delete_last_checkpoint_commit(output: Path) -> None:
    """Leave the checkpoints as if the job had stopped just after writing its last batch."""
    for commits in output.glob("_checkpoints/*/commits"):
        last = max(int(file.name) for file in commits.glob("[0-9]*"))
        (commits / str(last)).unlink()
        (commits / f".{last}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    """Each job run on two shuffled files, stopped, and run again after a third has landed."""
    odd = tables.edge_case_rows()
    folder = tmp_path_factory.mktemp("streams")

    def run(job) -> tuple:
        streamed, _ = STREAMING_JOBS[job]
        data = folder / job.__name__ / "in"
        output = folder / job.__name__ / "out"
        shuffled = {
            name: random.Random(2).sample(odd[name], len(odd[name]))
            for name in streamed
        }
        for name in odd.keys() - streamed:
            land(data, name, odd[name])
        for third in range(3):
            for name in streamed:
                land(data, name, shuffled[name][third::3])
            if third == 1:
                job(spark, str(data), str(output), files_per_batch=1)
                delete_last_checkpoint_commit(output)
        return (
            str(data),
            str(output),
            job(spark, str(data), str(output), files_per_batch=1),
        )

    return run_cases_concurrently(run, STREAMING_JOBS)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_the_final_table_is_that_of_all_input(runs, job):
    data, _, result = runs(job)
    assert_matches_sql(result, STREAMING_JOBS[job][1], data)


def test_each_answerer_is_queued_exactly_once(spark, runs):
    _, output, register = runs(answerers.stream_new_answerers)
    assert rows(read_table(spark, output, answerers.LOOKUP_QUEUE)) == rows(
        register, "user_id"
    )


def test_each_bad_fetch_is_quarantined_exactly_once(spark, runs):
    data, output, _ = runs(ingestion.stream_upsert_answers)
    landed = run_sql(
        "SELECT DISTINCT fetch_id, payload FROM excerpt_pages", data
    ).to_pylist()
    bad = sorted(
        tuple(row.values()) for row in landed if row["payload"] in tables.BAD_PAYLOADS
    )
    quarantine = read_table(spark, output, ingestion.BAD_EXCERPT_FETCHES)
    assert rows(quarantine, "fetch_id", "payload") == bad


def test_a_crawl_is_published_only_while_it_is_complete(spark, tmp_path, out):
    def after(fetch_id: int, page_no: int, has_more: bool) -> list[int]:
        fetch = (1, "tag", 1, page_no, page([{"question_id": fetch_id}], has_more))
        land(tmp_path, "question_pages", fetches(fetch, first_id=fetch_id))
        published = ingestion.stream_ingest_questions(spark, str(tmp_path), out)
        return [question for (question,) in rows(published, "question_id")]

    assert after(2, page_no=2, has_more=False) == []
    assert after(1, page_no=1, has_more=True) == [1, 2]
    assert after(3, page_no=2, has_more=True) == []
    assert after(4, page_no=3, has_more=False) == [1, 3, 4]


def test_usage_passes_the_quota_and_starts_afresh_each_day(spark, tmp_path):
    landed = fetches(*[(1, "tag", 1, 1, None)] * 20)
    folder = tables.write_tables(tmp_path, question_pages=landed)
    usage = metrics.stream_request_usage(spark, folder, quota=8)
    hours = [
        row[1:] for row in rows(usage, "date", "hour", "day_requests", "over_quota")
    ]
    assert hours == [(22, 8, False), (23, 17, True), (0, 3, False)]
