"""Request backends that call the live web service or replay recorded responses."""

import gzip
import json
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.defaults import REQUEST_RATE
from tagtide.execution import broadcast_if_small, materialize
from tagtide.feeds import CRAWL_KEYS, Feed
from tagtide.operators.crawls import compute_crawl_status, with_parsed_response

# Takes a request path and returns the response body, or None if there is none. Runs on executors.
# An exception fails the job, which can then be restarted.
Fetcher = Callable[[str], str | None]

# Number of tasks that send requests concurrently.
CONNECTIONS = 8
# Exponential backoff: the delay doubles with each consecutive throttled request, up to the maximum.
BACKOFF_SECONDS, MAX_BACKOFF_SECONDS = 1.0, 60.0
# Approximate maximum size of the recorded payloads replayed by one task.
REPLAY_TASK_BYTES = 16 << 20

_GZIP_MAGIC = b"\x1f\x8b"


@dataclass(frozen=True)
class HttpFetcher:
    """Sends requests to the web service and returns the body, even for HTTP error statuses.

    ``parameters`` and ``credentials`` are added to every request. Credentials are redacted from
    response bodies and transport errors are discarded, since either may contain the URL.
    """

    base_url: str
    parameters: Mapping[str, str] = field(default_factory=dict)
    credentials: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0
    opener: Callable = urlopen

    def __call__(self, path: str) -> str | None:
        query_string = urlencode({**self.parameters, **self.credentials})
        url = (
            f"{self.base_url}{path}&{query_string}"
            if query_string
            else f"{self.base_url}{path}"
        )
        try:
            with self._open(url) as response:
                raw = response.read()
            raw = gzip.decompress(raw) if raw.startswith(_GZIP_MAGIC) else raw
        except (OSError, EOFError, HTTPException):
            return None
        body = raw.decode("utf-8", errors="replace")
        for secret in filter(None, self.credentials.values()):
            body = body.replace(secret, "***").replace(quote_plus(secret), "***")
        return body

    def _open(self, url: str):
        try:
            return self.opener(url, timeout=self.timeout_seconds)
        except HTTPError as response:
            return response


class RateLimitedFetcher:
    """Limits a connection to one request per ``interval`` seconds and honors server backoff.

    The first request also waits, because another task may have just used the connection.
    """

    def __init__(self, fetch: Fetcher, interval: float):
        self._fetch, self._interval = fetch, interval
        self._next, self._backoff = None, 0.0

    def __call__(self, path: str) -> str | None:
        time.sleep(
            self._interval
            if self._next is None
            else max(self._next - time.monotonic(), 0)
        )
        start_time = time.monotonic()
        payload = self._fetch(path)
        next_backoff = min(2 * self._backoff or BACKOFF_SECONDS, MAX_BACKOFF_SECONDS)
        self._backoff = next_backoff if is_throttled(payload) else 0.0
        server_backoff = parse_body(payload).get("backoff")
        delay = max(
            self._backoff,
            server_backoff if isinstance(server_backoff, int | float) else 0,
        )
        self._next = max(start_time + self._interval, time.monotonic() + delay)
        return payload


def parse_body(payload: str | None) -> dict:
    """Parse a payload as a JSON object, returning an empty dict if it is not one."""
    try:
        # int() rejects NaN and Infinity, which Python accepts although they are not valid JSON.
        body = json.loads(payload or "", parse_constant=int)
    except (ValueError, RecursionError):
        return {}
    return body if isinstance(body, dict) else {}


def is_throttled(payload: str | None) -> bool:
    body = parse_body(payload)
    return body.get("error_id") == 429 or "throttl" in str(body.get("error_name"))


class Service(Protocol):
    """A backend that handles the crawler's requests."""

    def distribute(self, cursors_df: DataFrame) -> DataFrame:
        """Partition cursors across tasks, adding any columns that their fetchers need.

        A cursor requests either up to ``pages`` pages of a crawl, starting at ``first_page``, or
        a user's top tags.
        """

    def connector(self) -> Callable[[dict], Fetcher]:
        """Return a factory that runs on executors and provides the fetcher for a cursor."""


@dataclass(frozen=True)
class LiveService:
    """Runs a fetcher on ``connections`` tasks, limited to ``rate`` requests per second in total."""

    fetch: Fetcher
    connections: int = CONNECTIONS
    rate: float = REQUEST_RATE

    def distribute(self, cursors_df: DataFrame) -> DataFrame:
        return cursors_df.repartition(self.connections)

    def connector(self) -> Callable[[dict], Fetcher]:
        rate_limited_fetcher = RateLimitedFetcher(
            self.fetch, self.connections / self.rate
        )
        return lambda cursor: rate_limited_fetcher


@dataclass(frozen=True)
class RecordedLookupService:
    """Replays recorded lookups: a user's n-th request returns their n-th response, if any."""

    replies: DataFrame

    def distribute(self, cursors_df: DataFrame) -> DataFrame:
        max_request_no = cursors_df.agg(F.max("request_no")).first()[0]
        request_no = F.row_number().over(
            Window.partitionBy("user_id").orderBy("reply_id")
        )
        numbered_df = self.replies.select(
            "user_id", "payload", request_no.alias("request_no")
        )
        responses_df = numbered_df.filter(F.col("request_no") <= max_request_no)
        return cursors_df.join(responses_df, ["user_id", "request_no"], "left")

    def connector(self) -> Callable[[dict], Fetcher]:
        return lambda cursor: lambda path: cursor["payload"]


@dataclass(frozen=True)
class RecordedPageService:
    """Replays recorded fetches: each page returns its latest successful response, if any.

    Recorded crawls have a known length, so the batches of a long crawl are replayed in parallel.
    Each batch is joined only to the pages it may request, and the task count scales with data size.
    """

    fetches: DataFrame
    feed: Feed

    def distribute(self, cursors_df: DataFrame) -> DataFrame:
        latest_content = F.max_by(
            F.struct("payload", "item_count", "has_more"), "fetch_id"
        )
        matched_df = self.fetches.join(broadcast_if_small(cursors_df), CRAWL_KEYS)
        pages_df = materialize(
            with_parsed_response(matched_df, self.feed.item_type)
            .filter(F.col("items").isNotNull())
            .groupBy(*CRAWL_KEYS, "first_page", "pages", "page_no")
            .agg(latest_content.alias("content"))
            .select("*", "content.*")
            .drop("content")
        )
        first_page = F.col("first_page")
        batch_size = F.col("pages")
        page_no = F.col("page_no")
        start_pages = F.explode(
            F.sequence(first_page, F.greatest(first_page, "end_page"), batch_size)
        )
        batches_df = cursors_df.join(
            compute_crawl_status(pages_df), CRAWL_KEYS, "left"
        ).withColumn("first_page", start_pages)
        total_bytes = pages_df.agg(F.sum(F.octet_length("payload"))).first()[0] or 0
        parallelism = cursors_df.sparkSession.sparkContext.defaultParallelism
        batch_keys = [*CRAWL_KEYS, "first_page"]
        num_partitions = max(parallelism, total_bytes // REPLAY_TASK_BYTES + 1)
        recorded_df = (
            pages_df.withColumn(
                "first_page", page_no - F.pmod(page_no - first_page, batch_size)
            )
            .repartition(num_partitions, *batch_keys)
            .groupBy(*batch_keys)
            .agg(F.collect_list(F.struct("page_no", "payload")).alias("recorded"))
        )
        return batches_df.repartition(num_partitions, *batch_keys).join(
            recorded_df.hint("merge"), batch_keys, "left"
        )

    def connector(self) -> Callable[[dict], Fetcher]:
        return _make_replay_fetcher


def _make_replay_fetcher(cursor: dict) -> Fetcher:
    request = cursor["request"]
    pages = cursor["recorded"] or ()
    return {request.format(page["page_no"]): page["payload"] for page in pages}.get
