"""Jobs that compute growth metrics for each tag."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tagtide.execution import materialize, resolve_output_dir
from tagtide.functions.dates import days_before
from tagtide.operators import trends
from tagtide.operators.snapshots import filter_by_snapshot_dates, filter_by_watchlist
from tagtide.schemas import QUESTIONS, WATCHLIST, TableSpec
from tagtide.sources.inputs import latest_stored_day, read_table
from tagtide.sources.tables import store, store_partition

# The daily, backfill and streaming jobs all share these table definitions.
VIEW_DELTA = TableSpec(
    "view_delta",
    "tag string, date date, views bigint, next_views bigint, delta bigint",
    partition_by="date",
)
QUESTION_DELTA = TableSpec(
    "question_delta",
    "tag string, week_of date, question_delta bigint, total_to_date bigint, snapshot_date date",
    partition_by="snapshot_date",
)


def daily_view_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None
) -> DataFrame:
    """Write the day-over-day change in total views for each watched tag.

    ``day`` is the run date and defaults to the latest snapshot date. The rows are dated the
    previous day and overwrite that partition of the ``view_delta`` table.
    """
    day = day or latest_stored_day(spark, data_dir, QUESTIONS)
    deltas = record_view_delta(
        _read_watched_questions(spark, data_dir),
        day,
        resolve_output_dir(spark, output_dir),
    )
    return deltas.select("tag", "date", "delta")


def weekly_question_delta(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None
) -> DataFrame:
    """Write each watched tag's question count and its week-over-week change.

    ``day`` is the run date and defaults to the latest snapshot date. The rows overwrite that
    partition of the ``question_delta`` table.
    """
    day = day or latest_stored_day(spark, data_dir, QUESTIONS)
    return record_question_delta(
        _read_watched_questions(spark, data_dir),
        day,
        resolve_output_dir(spark, output_dir),
    )


def view_delta_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``view_delta`` table for all days from one scan of the history."""
    deltas = trends.compute_view_deltas(
        trends.views_by_tag(_read_watched_questions(spark, data_dir))
    )
    return store(deltas, resolve_output_dir(spark, output_dir), VIEW_DELTA)


def question_delta_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``question_delta`` table for all days from one scan of the history.

    Days with no snapshot for any tag are skipped to avoid reporting a false drop to zero.
    """
    inputs = read_table(spark, data_dir, QUESTIONS), read_table(
        spark, data_dir, WATCHLIST
    )
    return store(
        question_delta_series(*inputs),
        resolve_output_dir(spark, output_dir),
        QUESTION_DELTA,
    )


def tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched tag's daily question and view totals, from which deltas are computed."""
    return trends.totals_by_tag(
        _read_watched_questions(spark, data_dir)
    ).withColumnRenamed("queried_tag", "tag")


def tag_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank watched tags by signed weekly growth in views, after deduplicating snapshots."""
    return trends.rank_tags_by_growth(_read_watched_questions(spark, data_dir))


def view_delta_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each daily view delta by added, removed and retained questions."""
    return trends.compute_delta_breakdown(_read_watched_questions(spark, data_dir))


def trending_questions(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the questions with the largest view gains per tag and day."""
    return trends.find_trending_questions(read_table(spark, data_dir, QUESTIONS), top)


def questions_asked_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions asked per tag by week and year, including those before the first snapshot."""
    return trends.count_questions_by_period(read_table(spark, data_dir, QUESTIONS))


def tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions each tag pair shares per day, which are double-counted in totals."""
    return trends.compute_tag_overlap(read_table(spark, data_dir, QUESTIONS))


def question_delta_series(questions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the watched tags' question deltas for every day that has a snapshot for any tag."""
    counts = materialize(trends.questions_by_tag(questions))
    deltas = trends.compute_question_deltas(filter_by_watchlist(counts, watchlist))
    return deltas.join(
        counts.select("snapshot_date").distinct(), "snapshot_date", "semi"
    )


def record_view_delta(questions: DataFrame, day: date | None, folder: str) -> DataFrame:
    """Write and return the view deltas ending on ``day``, reading only two snapshot dates."""
    previous_day = days_before(day, 1)
    totals = trends.views_by_tag(filter_by_snapshot_dates(questions, previous_day, day))
    return store_partition(
        trends.compute_view_deltas(totals), folder, VIEW_DELTA, previous_day
    )


def record_question_delta(
    questions: DataFrame, day: date | None, folder: str
) -> DataFrame:
    """Write and return the question deltas ending on ``day``, reading only two snapshot dates."""
    counts = trends.questions_by_tag(
        filter_by_snapshot_dates(questions, days_before(day, trends.DAYS_PER_WEEK), day)
    )
    deltas = filter_by_snapshot_dates(trends.compute_question_deltas(counts), day)
    return store_partition(deltas, folder, QUESTION_DELTA, day)


def _read_watched_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    questions = read_table(spark, data_dir, QUESTIONS)
    return filter_by_watchlist(questions, read_table(spark, data_dir, WATCHLIST))
