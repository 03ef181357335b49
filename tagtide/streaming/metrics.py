"""Streaming jobs that incrementally update metric tables.

Sums and counts are kept in Spark's state store, which applies each input row exactly once. Each
micro-batch emits only the changed aggregates, and only the affected date partitions are rewritten.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.defaults import DAILY_QUOTA, STAFF_MARKERS
from tagtide.feeds import SEARCH_FEEDS, TOP_TAG_ITEM_TYPE
from tagtide.functions.dates import utc_date, utc_hour
from tagtide.functions.payloads import parse_response
from tagtide.operators import community, trends
from tagtide.operators.batches import union_batches
from tagtide.operators.snapshots import SNAPSHOT_KEYS, filter_by_watchlist
from tagtide.plans.community import COMMUNITY_SHARE, HEADLINE_METRICS, read_staff
from tagtide.plans.trends import VIEW_DELTA
from tagtide.schemas import ANSWERS, QUESTIONS, TOP_TAG_RESPONSES, WATCHLIST, TableSpec
from tagtide.sources.inputs import read_table
from tagtide.sources.tables import replace_rows
from tagtide.streaming.runner import StreamJob, foreach_batch_writer

VIEW_TOTALS = TableSpec(
    "view_totals",
    "queried_tag string, snapshot_date date, views bigint",
    partition_by="snapshot_date",
)
NAME_COUNTS = TableSpec(
    "answers_by_name",
    "queried_tag string, snapshot_date date, owner_display_name string, answers bigint",
    partition_by="snapshot_date",
)
REQUEST_USAGE = TableSpec(
    "request_usage",
    "date date, hour int, requests bigint, failures bigint, day_requests bigint, "
    "over_quota boolean",
    partition_by="date",
)


def stream_view_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``view_delta``. A late row corrects both deltas that use its date."""
    job = StreamJob(spark, data_dir, output_dir, files_per_batch, every)
    totals = job.table(VIEW_TOTALS)
    deltas = job.table(VIEW_DELTA)

    def refresh_deltas(updates: DataFrame) -> None:
        totals.replace_scope(updates, updates.select(*SNAPSHOT_KEYS))
        dates = _with_offset_days(totals.partitions_of(updates), -1)
        new_deltas = trends.compute_view_deltas(
            totals.read(_with_offset_days(dates, 1))
        )
        deltas.overwrite_partitions(new_deltas.filter(F.col("date").isin(dates)), dates)

    watchlist_questions = filter_by_watchlist(
        job.read(QUESTIONS), read_table(spark, data_dir, WATCHLIST)
    )
    job.run(
        view_delta=foreach_batch_writer(
            trends.views_by_tag(watchlist_questions), refresh_deltas
        )
    )
    return deltas.read().select("tag", "date", "delta")


def stream_community_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update ``community_share``, using exact counts of distinct names."""
    job = StreamJob(spark, data_dir, output_dir, files_per_batch, every)
    counts = job.table(NAME_COUNTS)
    shares = job.table(COMMUNITY_SHARE)
    staff = read_staff(spark, data_dir, roster, markers)

    def merge_max_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        # Counts only increase, so take the max. Unlike a join, groupBy also matches null names.
        grouped = existing.unionByName(updates).groupBy(*SNAPSHOT_KEYS, community.NAME)
        return grouped.agg(F.max("answers").alias("answers"))

    def refresh_shares(updates: DataFrame) -> None:
        counts.merge(updates, merge_max_counts)
        dates = counts.partitions_of(updates)
        shares.overwrite_partitions(
            community.compute_community_shares(counts.read(dates), staff), dates
        )

    job.run(
        community_share=foreach_batch_writer(
            community.answers_by_name(job.read(ANSWERS)), refresh_shares
        )
    )
    return shares.read().select("date", "tag", *HEADLINE_METRICS)


def stream_request_usage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    quota: int = DAILY_QUOTA,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track requests and failures across all three feeds per UTC hour against the daily quota."""
    job = StreamJob(spark, data_dir, output_dir, files_per_batch, every)
    usage = job.table(REQUEST_USAGE)

    def read_requests(spec: TableSpec, item_type: str) -> DataFrame:
        return job.read(spec).select(
            F.lit(spec.name).alias("feed"),
            "fetch_id",
            utc_date(F.col("fetched_at")).alias("date"),
            utc_hour(F.col("fetched_at")).alias("hour"),
            parse_response(F.col("payload"), item_type).isNull().alias("failed"),
        )

    def merge_with_running_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
        counts = existing.select(updates.columns)
        merged = replace_rows(counts, updates, updates.select("date", "hour"))
        running_total = F.sum("requests").over(
            Window.partitionBy("date").orderBy("hour")
        )
        return merged.withColumns(
            {"day_requests": running_total, "over_quota": running_total > quota}
        )

    search_requests = [
        read_requests(feed.pages, feed.item_type) for feed in SEARCH_FEEDS
    ]
    hourly_counts = (
        union_batches(
            *search_requests, read_requests(TOP_TAG_RESPONSES, TOP_TAG_ITEM_TYPE)
        )
        .dropDuplicates(["feed", "fetch_id"])
        .groupBy("date", "hour")
        .agg(F.count("*").alias("requests"), F.count_if("failed").alias("failures"))
    )
    job.run(
        request_usage=foreach_batch_writer(
            hourly_counts, lambda batch: usage.merge(batch, merge_with_running_totals)
        )
    )
    return usage.read()


def _with_offset_days(days: list[date], offset: int) -> list[date]:
    return sorted({*days, *(day + timedelta(days=offset) for day in days)})
