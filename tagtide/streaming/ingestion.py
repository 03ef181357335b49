"""Streaming jobs that ingest pages as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.feeds import CRAWL_KEYS, EXCERPT_FEED, QUESTION_FEED
from tagtide.operators import crawls
from tagtide.schemas import TableSpec
from tagtide.streaming.runner import StreamJob, foreach_batch_writer

GOOD_QUESTION_PAGES = TableSpec(
    "good_question_pages",
    "crawl_id bigint, queried_tag string, snapshot_date date, page_no int, fetch_id bigint, "
    f"has_more boolean, item_count int, items array<{QUESTION_FEED.item_type}>",
    partition_by="snapshot_date",
)
CRAWLED_QUESTIONS = TableSpec(
    "crawled_questions",
    "crawl_id bigint, queried_tag string, snapshot_date date, page_no int, item_no int, "
    "question_id bigint, title string, view_count bigint, creation_date date, "
    "last_edit_date date, last_activity_date date",
    partition_by="snapshot_date",
    shard_by=("crawl_id", "queried_tag"),
)
CURRENT_ANSWERS = TableSpec(
    "current_answers",
    "post_id bigint, question_id bigint, owner_user_id bigint, owner_display_name string, "
    "snapshot_date date, fetch_id bigint, item_no int",
)
BAD_EXCERPT_FETCHES = TableSpec(
    "bad_excerpt_fetches",
    f"{EXCERPT_FEED.pages.ddl}, reason string",
    partition_by="snapshot_date",
)


def stream_ingest_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest question pages in any arrival order and publish each crawl once it is complete.

    Valid pages are staged in a table rather than in per-key state, so a crawl can be any length.
    Each micro-batch re-evaluates the crawls it affects. A newer fetch therefore corrects a
    published crawl, or retracts it if the fetch indicates a next page that has not arrived.
    """
    job = StreamJob(spark, data_dir, output_dir, files_per_batch, every)
    staging = job.table(GOOD_QUESTION_PAGES)
    published = job.table(CRAWLED_QUESTIONS)

    def publish_crawls(pages: DataFrame) -> None:
        # A replayed batch appends duplicate fetches, which do not affect crawl status.
        staging.append(pages)
        batch_keys = materialize(pages.select(*CRAWL_KEYS).distinct())
        staged_pages = staging.read(staging.partitions_of(batch_keys))
        staged_pages = crawls.materialize_responses(
            staged_pages.join(broadcast_if_small(batch_keys), CRAWL_KEYS, "left_semi")
        )
        crawl_status = materialize(
            crawls.compute_crawl_status(crawls.summarize_pages(staged_pages))
        )
        items = crawls.walked_items(staged_pages, crawl_status)
        # Skip the rewrite for crawls that are still incomplete and unpublished.
        complete_keys = crawl_status.filter(F.col("status") == crawls.COMPLETE).select(
            *CRAWL_KEYS
        )
        published_keys = (
            published.read(published.partitions_of(batch_keys))
            .select(*CRAWL_KEYS)
            .distinct()
        )
        scope = complete_keys.union(
            batch_keys.join(published_keys, CRAWL_KEYS, "left_semi")
        )
        published.replace_scope(crawls.with_question_dates(items), scope)

    pages = crawls.get_valid_fetches(
        job.read(QUESTION_FEED.pages), QUESTION_FEED.item_type
    )
    job.run(crawled_questions=foreach_batch_writer(pages, publish_crawls))
    return published.read()


def stream_upsert_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest row per answer from excerpt pages, without waiting for crawls to finish.

    Recency is determined by snapshot date, then fetch id, then position in the page, so a
    late-arriving crawl for an older date cannot overwrite newer rows. Invalid fetches are
    quarantined in ``bad_excerpt_fetches``.
    """
    job = StreamJob(spark, data_dir, output_dir, files_per_batch, every)
    current_answers = job.keyed(CURRENT_ANSWERS, newest_answers)
    quarantine = job.table(BAD_EXCERPT_FETCHES)

    def upsert_batch(responses: DataFrame) -> None:
        invalid_fetches = responses.filter(F.col("items").isNull()).dropDuplicates(
            ["fetch_id"]
        )
        quarantined_ids = quarantine.read(
            dates := quarantine.partitions_of(invalid_fetches)
        ).select("fetch_id")
        if dates:
            reason = F.lit("not a JSON object with an items array")
            quarantine.append(
                invalid_fetches.join(
                    quarantined_ids, "fetch_id", "left_anti"
                ).withColumn("reason", reason)
            )
        items = crawls.flatten_items(
            responses.select("snapshot_date", "fetch_id", "items")
        )
        current_answers.upsert(
            crawls.answers_only(items).filter(F.col("post_id").isNotNull())
        )

    responses = crawls.with_parsed_response(
        job.read(EXCERPT_FEED.pages), EXCERPT_FEED.item_type
    )
    pruned_responses = responses.withColumn(
        "payload", F.when(F.col("items").isNull(), F.col("payload"))
    )
    job.run(current_answers=foreach_batch_writer(pruned_responses, upsert_batch))
    return current_answers.read().drop("item_no")


def newest_answers(answers: DataFrame) -> DataFrame:
    """Return the latest row per answer from rows with the ``current_answers`` schema."""
    latest_row = F.max_by(
        F.struct(*answers.columns), F.struct("snapshot_date", "fetch_id", "item_no")
    )
    return answers.groupBy("post_id").agg(latest_row.alias("row")).select("row.*")
