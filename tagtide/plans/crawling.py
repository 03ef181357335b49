"""Jobs that run crawls and validate the landed responses."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import DAILY_QUOTA, REQUEST_RATE
from tagtide.execution import resolve_output_dir, run_concurrently
from tagtide.feeds import SEARCH_FEEDS, Feed
from tagtide.functions.payloads import parse_response
from tagtide.operators import crawls
from tagtide.operators.batches import union_batches
from tagtide.operators.item_schema import infer_fields
from tagtide.operators.snapshots import filter_by_watchlist
from tagtide.schemas import WATCHLIST
from tagtide.sources.crawler import PAGES_PER_BATCH, Quota, crawl, landing_table
from tagtide.sources.inputs import read_spread, read_table
from tagtide.sources.service import (
    CONNECTIONS,
    Fetcher,
    LiveService,
    RecordedPageService,
)


def crawl_watchlist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fetch: Fetcher | None = None,
    day: date | None = None,
    connections: int = CONNECTIONS,
    rate: float = REQUEST_RATE,
    quota: int = DAILY_QUOTA,
    quota_day: date | None = None,
    pages_per_leg: int = PAGES_PER_BATCH,
    retry_failed: bool = False,
) -> DataFrame:
    """Paginate through both search feeds for every watchlist tag and land the raw responses.

    If ``day`` is set, each tag is crawled once for that day; otherwise the recorded crawls of
    watchlist tags are rerun. Pages are written to the landing tables read by the ingestion jobs
    and are not requested again after a restart. Returns the outcome of each page.

    Requests go through ``fetch``, one feed at a time. All ``connections`` share a rate limit of
    ``rate`` requests per second, and throttled requests are retried with backoff. The run stops
    when the requests recorded in the output directory reach ``quota`` for ``quota_day`` (default:
    today). Without ``fetch``, recorded responses are replayed instead of calling the API.
    """
    folder = resolve_output_dir(spark, output_dir)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    remaining_quota = Quota.of(spark, folder, quota, quota_day) if fetch else None

    def crawl_feed(feed: Feed) -> DataFrame:
        read_fetches = partial(read_spread, spark, data_dir, feed.pages)
        return crawl(
            (
                _build_daily_crawls(watchlist, day)
                if day
                else filter_by_watchlist(read_fetches(), watchlist)
            ),
            feed,
            (
                LiveService(fetch, connections, rate)
                if fetch
                else RecordedPageService(read_fetches(), feed)
            ),
            landing_table(spark, folder, feed),
            quota=remaining_quota,
            pages_per_leg=pages_per_leg,
            retry_failed=retry_failed,
        )

    if fetch:
        return _run_for_search_feeds(
            spark, {feed: crawl_feed(feed) for feed in SEARCH_FEEDS}.get
        )
    return _run_for_search_feeds(spark, crawl_feed)


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status, progress and failed fetch count of every landed crawl."""
    return _run_for_search_feeds(
        spark,
        lambda feed: crawls.audit_crawls(_read_page_summaries(spark, data_dir, feed)),
    )


def crawl_resume_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request needed to resume each incomplete crawl."""

    def build_requests(feed: Feed) -> DataFrame:
        return crawls.build_resume_requests(
            crawls.compute_crawl_status(_read_page_summaries(spark, data_dir, feed)),
            feed,
        )

    return _run_for_search_feeds(spark, build_requests)


def infer_item_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each feed's flattened item schema per day to reveal schema drift."""

    def read_items(feed: Feed) -> DataFrame:
        fetches = read_spread(spark, data_dir, feed.pages).dropDuplicates(["fetch_id"])
        response = parse_response(F.col("payload"), "variant")
        return fetches.select(
            "snapshot_date", F.explode(response["items"]).alias("item")
        )

    return infer_fields(
        _run_for_search_feeds(spark, read_items), ["feed", "snapshot_date"]
    )


def _run_for_search_feeds(
    spark: SparkSession, job: Callable[[Feed], DataFrame]
) -> DataFrame:
    def run_for_feed(feed: Feed) -> DataFrame:
        return job(feed).select(F.lit(feed.name).alias("feed"), "*")

    return union_batches(
        *run_concurrently(spark, *(partial(run_for_feed, f) for f in SEARCH_FEEDS))
    )


def _read_page_summaries(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    fetches = read_spread(spark, data_dir, feed.pages)
    return crawls.summarize_pages(crawls.with_parsed_response(fetches, feed.item_type))


def _build_daily_crawls(watchlist: DataFrame, day: date) -> DataFrame:
    """Build one crawl per tag, deriving the ID from ``day`` so restarts resume the same crawls."""
    return watchlist.select(
        F.lit(int(day.strftime("%Y%m%d"))).cast("long").alias("crawl_id"),
        F.col("tag").alias("queried_tag"),
        F.lit(day).alias("snapshot_date"),
    )
