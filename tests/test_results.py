"""Test each job that has a reference SQL query against it, on sample and edge-case tables."""

import pytest

from tagtide.cli import find_jobs
from tagtide.plans import (
    community_sql,
    corpus_sql,
    crawling_sql,
    daily_sql,
    expertise_sql,
    exports_sql,
    history_sql,
    ingestion_sql,
    latent_sql,
    reports_sql,
    similarity_sql,
    text_sql,
    trends_sql,
)
from tagtide.streaming import answerers_sql, metrics_sql
from tagtide.streaming import ingestion_sql as streaming_sql
from tests.compare import assert_same_table, run_sql
from tests.parallel import run_cases_concurrently

JOBS = find_jobs()

# Each batch job's reference query is the constant with the job's name in uppercase.
SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        community_sql,
        corpus_sql,
        crawling_sql,
        daily_sql,
        expertise_sql,
        exports_sql,
        history_sql,
        ingestion_sql,
        latent_sql,
        reports_sql,
        similarity_sql,
        text_sql,
        trends_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in JOBS
} | {
    "approx_related_questions": similarity_sql.RELATED_QUESTIONS,
    "stream_ingest_questions": streaming_sql.CRAWLED_QUESTIONS,
    "stream_upsert_answers": streaming_sql.CURRENT_ANSWERS,
    "stream_view_delta": metrics_sql.VIEW_DELTAS,
    "stream_community_share": metrics_sql.COMMUNITY_SHARES,
    "stream_request_usage": metrics_sql.REQUEST_USAGE,
    "stream_new_answerers": answerers_sql.ANSWERER_REGISTER,
    "stream_expertise": answerers_sql.TAG_HISTOGRAM,
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, sample_dir, empty_dir):
    """Return each selected case's input directory and result. Small jobs run faster concurrently."""
    input_dirs = {"odd": odd_dir, "sample": sample_dir, "empty": empty_dir}
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module
    ]

    def run_case(case: tuple[str, str]) -> tuple:
        job_name, dataset = case
        return input_dirs[dataset], JOBS[job_name](spark, input_dirs[dataset]).toArrow()

    return run_cases_concurrently(run_case, cases)


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_result_matches_reference_sql(results, name, tables):
    input_dir, result = results((name, tables))
    assert len(result) > 0
    assert_same_table(result, run_sql(SQL_STATEMENTS[name], input_dir))


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_empty_result(results, name, tables):
    _, result = results((name, tables))
    assert len(result) == 0
