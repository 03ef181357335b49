"""Send API requests from executors and write the raw responses to landing tables.

Requests run in batches, and each batch is committed before the next starts. Pending work is always
derived from the landing table, so a restart repeats no committed request and loses at most one batch.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.execution import broadcast_if_small, materialize, release_materialized
from tagtide.feeds import CRAWL_KEYS, SEARCH_FEEDS, Feed
from tagtide.functions.requests import build_page_request, build_top_tags_request
from tagtide.operators.batches import union_batches
from tagtide.operators.crawls import COMPLETE, UNFINISHED, compute_crawl_status
from tagtide.schemas import TOP_TAG_RESPONSES
from tagtide.sources.service import Fetcher, Service, is_throttled, parse_body
from tagtide.sources.tables import Table

MORE = "more"
LAST = "last"
GOOD = "good"
FAILED = "failed"

PAGES_PER_BATCH = 250
LOOKUPS_PER_BATCH = 2500
# Maximum retries per page while the service is throttling requests.
MAX_THROTTLE_RETRIES = 5


@dataclass
class Quota:
    """The remaining daily request quota, shared by all feeds and lookups in one folder."""

    day: date
    left: int

    @classmethod
    def of(
        cls, spark: SparkSession, folder: str, limit: int, day: date | None = None
    ) -> "Quota":
        """Subtract the requests charged to ``day`` (default: current UTC day) from ``limit``."""
        day = day or datetime.now(UTC).date()
        tables = [landing_table(spark, folder, feed) for feed in SEARCH_FEEDS]
        tables.append(lookup_table(spark, folder))
        usage_df = union_batches(
            *(table.read().select("quota_day") for table in tables)
        )
        return cls(day, limit - usage_df.where(F.col("quota_day") == day).count())


def landing_table(spark: SparkSession, folder: str, feed: Feed) -> Table:
    """Return the feed's page table, read by ingestion, with added crawler metadata columns."""
    ddl = f"{feed.pages.ddl}, outcome string, item_count int, quota_day date"
    return Table(spark, folder, replace(feed.pages, ddl=ddl))


def lookup_table(spark: SparkSession, folder: str) -> Table:
    """Return the lookup response table. Crawler rows have a 1-based ``request_no`` per user."""
    ddl = f"{TOP_TAG_RESPONSES.ddl}, request_no int, attempt int, outcome string, quota_day date"
    return Table(spark, folder, replace(TOP_TAG_RESPONSES, ddl=ddl))


def crawl(
    crawls_df: DataFrame,
    feed: Feed,
    service: Service,
    landing: Table,
    *,
    quota: Quota | None = None,
    pages_per_leg: int = PAGES_PER_BATCH,
    retry_failed: bool = False,
) -> DataFrame:
    """Paginate each crawl until its last page or first failure, and return each page's outcome.

    Each response indicates whether another page follows, so crawls run in parallel but fetch their
    pages sequentially. With ``retry_failed``, crawls that stopped at a failed page in a previous run
    retry it once. When ``quota`` is exhausted, the remaining crawls are left for a later run.
    """
    if pages_per_leg < 1:
        raise ValueError(f"pages_per_leg must be at least 1, not {pages_per_leg}.")
    crawls_df = materialize(crawls_df.select(*CRAWL_KEYS).distinct())
    days = landing.partitions_of(crawls_df)
    get_fetcher = service.connector()
    writer = _FetchBatchWriter(landing, days, quota, _max_fetch_id(landing.read()))

    def read_page_outcomes() -> DataFrame:
        latest = F.max_by(F.struct("outcome", "item_count"), "fetch_id").alias("latest")
        fetches_df = landing.read(days).join(
            broadcast_if_small(crawls_df), CRAWL_KEYS, "left_semi"
        )
        return (
            fetches_df.groupBy(*CRAWL_KEYS, "page_no")
            .agg(latest)
            .select(*CRAWL_KEYS, "page_no", "latest.*")
        )

    while writer.may_go_on():
        batch_df = pending_df = _get_crawl_cursors(
            crawls_df, read_page_outcomes(), retry_failed
        )
        if not (num_crawls := batch_df.count()):
            break
        requests_per_crawl = pages_per_leg * (1 + MAX_THROTTLE_RETRIES)
        if quota:
            requests_per_crawl = max(quota.left // num_crawls, 1)
            batch_df = (
                batch_df.orderBy(*CRAWL_KEYS).limit(quota.left)
                if quota.left < num_crawls
                else batch_df
            )
        request = build_page_request(feed.endpoint, F.col("queried_tag"), F.lit("{}"))
        limits = {"pages": F.lit(pages_per_leg), "allowance": F.lit(requests_per_crawl)}
        cursors_df = service.distribute(
            batch_df.withColumns({"request": request, **limits})
        )
        writer.land(
            cursors_df, lambda cursor: _fetch_pages(cursor, get_fetcher(cursor))
        )
        release_materialized(pending_df)
        retry_failed = False
    return read_page_outcomes()


def look_up_users(
    users_df: DataFrame,
    prior_fetches_df: DataFrame,
    service: Service,
    landing: Table,
    max_requests: int,
    quota: Quota | None = None,
) -> None:
    """Fetch each user's top tags, stopping on success or after ``max_requests`` requests.

    A request's ``attempt`` number includes the user's fetches in ``prior_fetches_df``. With a
    ``quota``, requests are ordered by attempt and then user id, so retries never starve new users.
    """

    def fetch_top_tags(user: dict) -> list[dict]:
        payload = get_fetcher(user)(user["request"])
        outcome = FAILED if _classify_payload(payload)[0] == FAILED else GOOD
        return [
            user
            | {"payload": payload, "outcome": outcome, "fetched_at": datetime.now(UTC)}
        ]

    attempts_df = prior_fetches_df.groupBy("user_id").agg(
        F.count_distinct("fetch_id").alias("tried")
    )
    users_df = materialize(
        users_df.select("user_id")
        .join(attempts_df, "user_id", "left")
        .fillna(0, ["tried"])
    )
    last_id = _max_fetch_id(union_batches(prior_fetches_df, landing.read()))
    get_fetcher = service.connector()
    writer = _FetchBatchWriter(landing, None, quota, last_id)
    while writer.may_go_on():
        pending_df = materialize(
            _get_pending_lookups(users_df, landing.read(), max_requests)
        )
        if (min_attempt := pending_df.agg(F.min("attempt")).first()[0]) is None:
            break
        batch_df = pending_df
        if quota:
            priority_df = pending_df.where(F.col("attempt") == min_attempt).orderBy(
                "user_id"
            )
            batch_df = priority_df.limit(min(quota.left, LOOKUPS_PER_BATCH))
        writer.land(service.distribute(batch_df), fetch_top_tags)
        release_materialized(pending_df)


@dataclass
class _FetchBatchWriter:
    """Appends batches of fetches to the given table partitions and deducts them from the quota."""

    landing: Table
    partitions: list | None
    quota: Quota | None
    last_id: int

    def may_go_on(self) -> bool:
        return self.quota is None or self.quota.left > 0

    def land(
        self, cursors_df: DataFrame, fetch_fn: Callable[[dict], Iterable[dict]]
    ) -> None:
        """Run ``fetch_fn`` on each row of ``cursors_df`` and append the resulting records."""
        # New ids exceed all existing ones, so a retry supersedes the original fetch.
        metadata_cols = {
            "fetch_id": F.monotonically_increasing_id() + (self.last_id + 1),
            "quota_day": F.lit(self.quota and self.quota.day),
        }
        schema = StructType(
            [
                field
                for field in self.landing.spec.schema
                if field.name not in metadata_cols
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # A row may hold all of a cursor's recorded pages, so convert one row at a time.
                for row_index in range(len(batch)):
                    (row,) = batch.slice(row_index, 1).to_pylist()
                    yield pa.RecordBatch.from_pylist(
                        list(fetch_fn(row)), schema=arrow_schema
                    )

        self.landing.append(
            cursors_df.mapInArrow(fetch_partition, schema).withColumns(metadata_cols)
        )
        appended_df = self.landing.read(self.partitions).where(
            F.col("fetch_id") > self.last_id
        )
        self.last_id, num_requests = appended_df.agg(
            F.max("fetch_id"), F.count("*")
        ).first()
        if self.quota:
            self.quota.left -= num_requests


def _max_fetch_id(fetches_df: DataFrame) -> int:
    return fetches_df.agg(F.max("fetch_id")).first()[0] or 0


def _get_pending_lookups(
    users_df: DataFrame, responses_df: DataFrame, max_requests: int
) -> DataFrame:
    """Return the next request for each user with no successful response and requests remaining."""
    progress_df = responses_df.groupBy("user_id").agg(
        F.max("request_no").alias("made"),
        F.count_if(F.col("outcome") == GOOD).alias("good"),
    )
    return (
        users_df.join(progress_df, "user_id", "left")
        .fillna(0, ["made", "good"])
        .where((F.col("good") == 0) & (F.col("made") < max_requests))
        .select(
            "user_id",
            (F.col("made") + 1).alias("request_no"),
            (F.col("made") + 1 + F.col("tried")).alias("attempt"),
            build_top_tags_request(F.col("user_id")).alias("request"),
        )
    )


def _get_crawl_cursors(
    crawls_df: DataFrame, pages_df: DataFrame, retry_failed: bool
) -> DataFrame:
    """Return the crawls with pages left to fetch, each with the ``first_page`` to resume from."""
    status_df = compute_crawl_status(
        pages_df.withColumn("has_more", F.col("outcome") == MORE)
    )
    status = F.coalesce("status", F.lit(UNFINISHED))
    return materialize(
        crawls_df.join(status_df, CRAWL_KEYS, "left")
        .where(status != COMPLETE if retry_failed else status == UNFINISHED)
        .select(*CRAWL_KEYS, F.coalesce("end_page", F.lit(1)).alias("first_page"))
    )


def _fetch_pages(cursor: dict, fetch: Fetcher) -> Iterator[dict]:
    """Fetch one batch of a crawl's pages, yielding a record per request, including throttled ones."""
    page_no, retries = cursor["first_page"], 0
    for _ in range(cursor["allowance"]):
        payload = fetch(cursor["request"].format(page_no))
        outcome, item_count = _classify_payload(payload)
        yield {
            **{key: cursor[key] for key in CRAWL_KEYS},
            "page_no": page_no,
            "fetched_at": datetime.now(UTC),
            "payload": payload,
            "outcome": outcome,
            "item_count": item_count,
        }
        if (
            outcome == FAILED
            and is_throttled(payload)
            and retries < MAX_THROTTLE_RETRIES
        ):
            retries += 1
        elif outcome == MORE and page_no + 1 < cursor["first_page"] + cursor["pages"]:
            page_no, retries = page_no + 1, 0
        else:
            return


def _classify_payload(payload: str | None) -> tuple[str, int | None]:
    body = parse_body(payload)
    if not isinstance(body.get("items"), list):
        return FAILED, None
    return MORE if body.get("has_more") is True else LAST, len(body["items"])
