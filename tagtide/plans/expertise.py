"""Jobs that profile answerers' expertise from their top tags.

In jobs that accept ``fetch``, all ``connections`` share a rate limit of ``rate`` requests per
second. These jobs stop when the requests recorded in the output directory reach ``quota`` for
``quota_day`` (default: today).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import DAILY_QUOTA, EXPERTISE_TAGS, REQUEST_RATE
from tagtide.execution import resolve_output_dir
from tagtide.operators import expertise
from tagtide.operators.batches import union_batches
from tagtide.operators.snapshots import filter_by_snapshot_dates, filter_by_tags
from tagtide.schemas import (
    ANSWERS,
    TOP_TAG_REPLIES,
    TOP_TAG_RESPONSES,
    USER_TAG_SCORES,
    TableSpec,
)
from tagtide.sources.catalog import is_same_table
from tagtide.sources.crawler import Quota, look_up_users, lookup_table
from tagtide.sources.inputs import latest_stored_day, read_table
from tagtide.sources.service import (
    CONNECTIONS,
    Fetcher,
    LiveService,
    RecordedLookupService,
    Service,
)
from tagtide.sources.tables import store

USER_TAGS = TableSpec(
    "user_tags", "user_id bigint, rank int, tag_name string, answer_score bigint"
)


def answerer_expertise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
    tags: Sequence[str] | None = EXPERTISE_TAGS,
    fetch: Fetcher | None = None,
    connections: int = CONNECTIONS,
    rate: float = REQUEST_RATE,
    quota: int = DAILY_QUOTA,
    quota_day: date | None = None,
) -> DataFrame:
    """Rank the top tags of users with answers under ``tags`` in one daily snapshot.

    If ``tags`` is empty or None, answerers of all tags are included. Top tags come from landed
    lookups. With ``fetch``, each answerer without a successful lookup is looked up once, and the
    response is saved to the output directory for later runs.
    """
    users = expertise.get_distinct_answerers(
        filter_by_tags(_read_answer_snapshot(spark, data_dir, day), tags or None)
    )
    if fetch is None:
        responses = read_table(spark, data_dir, TOP_TAG_RESPONSES)
    else:
        folder = resolve_output_dir(spark, output_dir)
        service = LiveService(fetch, connections, rate)
        remaining_quota = Quota.of(spark, folder, quota, quota_day)
        responses = union_batches(
            *_run_pending_lookups(users, data_dir, folder, service, 1, remaining_quota)
        )
    return expertise.rank_tags(
        expertise.tag_histogram(users, _extract_top_tags(responses))
    )


def user_top_tags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract each user's top answer tags from landed lookups and write them to ``user_tags``."""
    top_tags = _extract_top_tags(read_table(spark, data_dir, TOP_TAG_RESPONSES))
    return store(top_tags, resolve_output_dir(spark, output_dir), USER_TAGS)


def user_lookup_plan(
    spark: SparkSession, data_dir: str, *, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Schedule answerers without a successful lookup into daily batches that fit the quota."""
    users = expertise.get_distinct_answerers(read_table(spark, data_dir, ANSWERS))
    pending_users = expertise.get_pending_users(
        users, read_table(spark, data_dir, TOP_TAG_RESPONSES)
    )
    return expertise.schedule_lookups(pending_users, quota)


def look_up_answerers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fetch: Fetcher | None = None,
    connections: int = CONNECTIONS,
    rate: float = REQUEST_RATE,
    quota: int = DAILY_QUOTA,
    quota_day: date | None = None,
    max_requests: int = 3,
) -> DataFrame:
    """Look up answerers without a successful lookup, retrying failures, and land the responses.

    Users with no previous attempt go first. When run daily on the same output directory, the job
    resumes where the quota ran out and never repeats a recorded request. Without ``fetch``,
    responses are replayed from ``top_tag_replies`` and all days are processed in a single run.

    Returns every request so far, with its day and slot (assuming each day's full quota is spent
    on lookups), its outcome and, if successful, the returned tags.
    """
    folder = resolve_output_dir(spark, output_dir)
    if fetch:
        service = LiveService(fetch, connections, rate)
        remaining_quota = Quota.of(spark, folder, quota, quota_day)
    else:
        service = RecordedLookupService(read_table(spark, data_dir, TOP_TAG_REPLIES))
        remaining_quota = None
    users = expertise.get_distinct_answerers(read_table(spark, data_dir, ANSWERS))
    _, requests = _run_pending_lookups(
        users, data_dir, folder, service, max_requests, remaining_quota
    )
    return expertise.build_request_log(requests, quota)


def top_tags_per_user(
    spark: SparkSession, data_dir: str, *, top: int = expertise.NUM_TOP_TAGS
) -> DataFrame:
    """Rank each user's top tags from bulk scores, avoiding an API request per user."""
    return expertise.get_top_tags_by_score(
        read_table(spark, data_dir, USER_TAG_SCORES), top
    )


def expertise_by_tag(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Profile the top tags of each tag's answerers without consuming lookup quota."""
    answers = _read_answer_snapshot(spark, data_dir, day)
    return expertise.build_tag_profiles(answers, top_tags_per_user(spark, data_dir))


def _read_answer_snapshot(
    spark: SparkSession, data_dir: str, day: date | None
) -> DataFrame:
    answers = read_table(spark, data_dir, ANSWERS)
    return filter_by_snapshot_dates(
        answers, day or latest_stored_day(spark, data_dir, ANSWERS)
    )


def _run_pending_lookups(
    users: DataFrame,
    data_dir: str,
    folder: str,
    service: Service,
    max_requests: int,
    quota: Quota | None,
) -> tuple[DataFrame, DataFrame]:
    """Look up pending users and return the input responses and the responses landed by any run."""
    spark = users.sparkSession
    is_job_output = F.col("request_no").isNotNull()
    input_responses = lookup_table(spark, data_dir).read()
    landing_table = lookup_table(spark, folder)
    if is_same_table(spark, data_dir, folder, TOP_TAG_RESPONSES):
        input_responses = input_responses.filter(~is_job_output)
    pending_users = expertise.get_pending_users(users, input_responses)
    look_up_users(
        pending_users, input_responses, service, landing_table, max_requests, quota
    )
    return input_responses, landing_table.read().filter(is_job_output)


def _extract_top_tags(responses: DataFrame) -> DataFrame:
    return expertise.extract_lookup_tags(
        expertise.latest_lookups(expertise.get_valid_lookups(responses))
    )
