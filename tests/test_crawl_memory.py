"""Tests that ingestion tasks stream payloads and their items without buffering them."""

import re

from tagtide.execution import materialize
from tagtide.feeds import QUESTION_FEED
from tagtide.operators import crawls
from tests.compare import rows
from tests.executed import capture_executed_plans


def make_landed_pages(spark, *fetches: tuple):
    """Return first pages, parsed responses and crawl status for (fetch id, crawl id, payload)."""
    pages_df = materialize(
        spark.createDataFrame(
            fetches, "fetch_id long, crawl_id long, payload string"
        ).selectExpr(
            "*",
            "'a' AS queried_tag",
            "DATE '2024-01-01' AS snapshot_date",
            "1 AS page_no",
        )
    )
    responses_df = crawls.materialize_responses(
        crawls.with_parsed_response(pages_df, QUESTION_FEED.item_type)
    )
    return (
        pages_df,
        responses_df,
        materialize(crawls.compute_crawl_status(crawls.summarize_pages(responses_df))),
    )


def test_failed_fetches_are_deduplicated_without_grouping_by_payload(
    spark, as_on_a_cluster
):
    # These malformed responses are synthetic.
    malformed = [
        (1, 1, '{"items": ['),
        (1, 1, "<html>"),
        (2, 1, None),
        (2, 1, ""),
        (3, 2, "<html>"),
    ]
    pages_df, _, status_df = make_landed_pages(
        spark, *malformed, *malformed[1:], (4, 3, '{"items": []}')
    )
    failed_rows = []
    plans = capture_executed_plans(
        spark,
        lambda: failed_rows.extend(
            crawls.get_failed_crawl_fetches(pages_df, status_df).collect()
        ),
    )
    assert len(failed_rows) == len(malformed)
    assert {(row.fetch_id, row.crawl_id, row.payload) for row in failed_rows} == set(
        malformed
    )
    assert {row.reason for row in failed_rows} == {"page 1 has no good fetch"}
    grouping_keys = re.findall(r"^Keys \[\d+\]: .*", "\n".join(plans), re.MULTILINE)
    assert grouping_keys and not any("payload#" in line for line in grouping_keys)


def test_items_are_not_sorted_when_pages_exceed_broadcast_threshold(
    spark, nothing_is_small
):
    def make_fetch(fetch_id: int, crawl_id: int) -> tuple:
        return fetch_id, crawl_id, f'{{"items": [{{"question_id": {fetch_id}}}]}}'

    _, responses_df, status_df = make_landed_pages(
        spark, make_fetch(1, 1), make_fetch(2, 1), make_fetch(2, 1), make_fetch(3, 2)
    )
    items_df = crawls.walked_items(responses_df, status_df)
    assert "Sort" not in items_df._jdf.queryExecution().executedPlan().toString()
    assert rows(items_df, "crawl_id", "question_id") == [(1, 2), (2, 3)]
