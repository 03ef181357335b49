"""Entry point for the scheduled daily pipeline."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import STAFF_MARKERS
from tagtide.execution import resolve_output_dir, run_concurrently
from tagtide.feeds import EXCERPT_FEED, QUESTION_FEED
from tagtide.operators import community
from tagtide.operators.snapshots import (
    get_latest_snapshot_date,
    filter_by_snapshot_dates,
    filter_by_watchlist,
)
from tagtide.plans.community import HEADLINE_METRICS, read_staff, record_shares
from tagtide.plans.ingestion import load_history
from tagtide.plans.trends import record_question_delta, record_view_delta
from tagtide.schemas import WATCHLIST
from tagtide.sources.inputs import read_table


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
    since: date | None = None,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Ingest both feeds, update the history tables and store all three metrics for one day.

    ``day`` is the run date and defaults to the latest date in the updated history tables. Loading
    is incremental: only days with new input files are loaded, including late-arriving crawls, and
    the metrics read only the days they compare. If ``since`` is set, crawls for earlier days are
    deferred to a later run. Incomplete crawls are quarantined, and both history tables are written
    before any metric reads them. Each stage overwrites only its own output, so an interrupted job
    is safe to rerun. Returns the day's metrics for each watchlist tag that has history.
    """
    folder = resolve_output_dir(spark, output_dir)
    (questions, question_days), (answers, answer_days) = run_concurrently(
        spark,
        partial(load_history, spark, data_dir, folder, QUESTION_FEED, since),
        partial(load_history, spark, data_dir, folder, EXCERPT_FEED, since),
    )
    day = day or get_latest_snapshot_date(question_days, answer_days)
    watchlist = read_table(spark, data_dir, WATCHLIST)
    questions = filter_by_watchlist(questions, watchlist)
    answers = filter_by_watchlist(answers, watchlist)

    name_counts = community.answers_by_name(filter_by_snapshot_dates(answers, day))
    new_shares = community.compute_community_shares(
        name_counts, read_staff(spark, data_dir, roster, markers)
    )
    view_deltas, question_deltas, shares = run_concurrently(
        spark,
        partial(record_view_delta, questions, day, folder),
        partial(record_question_delta, questions, day, folder),
        partial(record_shares, new_shares, watchlist, day, folder),
    )

    snapshots = filter_by_watchlist(question_days.unionByName(answer_days), watchlist)
    tags = snapshots.select("queried_tag").distinct()
    return (
        tags.toDF("tag")
        .withColumn("snapshot_date", F.lit(day).cast("date"))
        .join(
            view_deltas.select("tag", F.col("delta").alias("view_delta")), "tag", "left"
        )
        .join(
            question_deltas.select("tag", "question_delta", "total_to_date"),
            "tag",
            "left",
        )
        .join(shares.select("tag", *HEADLINE_METRICS), "tag", "left")
    )
