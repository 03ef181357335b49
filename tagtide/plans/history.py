"""Jobs that audit and deduplicate the snapshot histories and derive compact tables from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import has_low_parallelism, resolve_output_dir
from tagtide.operators import history
from tagtide.operators.batches import union_batches
from tagtide.operators.snapshots import (
    get_snapshot_date_range,
    filter_by_snapshot_dates,
)
from tagtide.schemas import ANSWERS, QUESTIONS, WATCHLIST, TableSpec, conform_schema
from tagtide.sources.inputs import latest_stored_day, read_table
from tagtide.sources.keyed import KeyedTable
from tagtide.sources.tables import Table, store

POSTS = TableSpec(
    "posts",
    "item_type string, post_id bigint, question_id bigint, queried_tag string, snapshot_date date, "
    "creation_date date, title string, view_count bigint, owner_user_id bigint, "
    "owner_display_name string",
    partition_by="snapshot_date",
)
CURRENT_QUESTIONS = TableSpec(
    "current_questions",
    "question_id bigint, title string, view_count bigint, tags array<string>, first_seen date, "
    "last_seen date",
)
REPAIRED_QUESTIONS = TableSpec(
    "repaired_questions",
    "snapshot_date date, queried_tag string, question_id bigint, title string, view_count bigint, "
    "creation_date date, last_edit_date date, last_activity_date date, copies bigint",
    partition_by="snapshot_date",
)
TITLE_VERSIONS = TableSpec(
    "title_versions",
    "question_id bigint, version int, title string, valid_from date, valid_to date, "
    "days_seen bigint",
)


def union_post_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform question and answer snapshots to one schema and store them as one table of posts."""
    sources = (
        history.questions_as_posts(read_table(spark, data_dir, QUESTIONS)),
        history.answers_as_posts(read_table(spark, data_dir, ANSWERS)),
    )
    posts = union_batches(*(conform_schema(source, POSTS.schema) for source in sources))
    table = Table(spark, resolve_output_dir(spark, output_dir), POSTS)
    table.overwrite(posts, rebalance=has_low_parallelism(posts))
    return table.read()


def upsert_current_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None
) -> DataFrame:
    """Upsert daily snapshots into a table holding the latest record for each question.

    With ``day``, only that snapshot is merged. Otherwise, the job backfills all earlier days and
    then merges the latest. Out-of-order or repeated loads never overwrite newer values.
    ``is_live`` is derived on read, so questions missing from a new snapshot need no update.
    """
    questions = read_table(spark, data_dir, QUESTIONS)
    folder = resolve_output_dir(spark, output_dir)
    table = KeyedTable(spark, folder, CURRENT_QUESTIONS, history.merge_current)
    if day is None:
        day = latest_stored_day(spark, data_dir, QUESTIONS)
        table.upsert(
            history.get_latest_questions(
                questions.filter(F.col("snapshot_date") < F.lit(day))
            )
        )
    table.upsert(history.get_latest_questions(filter_by_snapshot_dates(questions, day)))
    current_questions = table.read()
    latest_date = current_questions.agg(F.max("last_seen")).first()[0]
    return current_questions.withColumn(
        "is_live", F.col("last_seen") == F.lit(latest_date)
    )


def repair_doubled_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the question history, with one row per question, tag and day.

    Duplicates come from tags listed twice, reruns and pagination shifts during a crawl.
    """
    deduplicated = history.deduplicate_questions(read_table(spark, data_dir, QUESTIONS))
    table = Table(spark, resolve_output_dir(spark, output_dir), REPAIRED_QUESTIONS)
    table.overwrite(deduplicated, rebalance=False)
    return table.read()


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report snapshot gaps and duplicates per watched tag and day; run before relying on deltas."""
    questions, answers, watchlist = (
        read_table(spark, data_dir, spec) for spec in (QUESTIONS, ANSWERS, WATCHLIST)
    )
    return history.audit_snapshots(
        questions, answers, watchlist, *get_snapshot_date_range(questions, answers)
    )


def question_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff full snapshots into a change log of added, removed and retitled questions per tag."""
    return history.build_change_log(read_table(spark, data_dir, QUESTIONS))


def question_title_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store an SCD Type 2 history of question titles from the daily snapshots."""
    versions = history.title_versions(read_table(spark, data_dir, QUESTIONS))
    return store(versions, resolve_output_dir(spark, output_dir), TITLE_VERSIONS)
