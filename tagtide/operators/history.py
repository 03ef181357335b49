"""Audit, deduplicate and aggregate the stored snapshot histories."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.functions.dates import epoch_to_date
from tagtide.functions.ordering import (
    desc_numeric_sort_keys,
    desc_date_sort_keys,
    winner,
)
from tagtide.operators.snapshots import SNAPSHOT_KEYS, filter_by_watchlist

# Approximate maximum number of snapshot rows sorted per task.
ROWS_PER_RANGE = 1_000_000


def questions_as_posts(questions: DataFrame) -> DataFrame:
    return questions.withColumns(
        {"item_type": F.lit("question"), "post_id": F.col("question_id")}
    )


def answers_as_posts(answers: DataFrame) -> DataFrame:
    return answers.withColumns(
        {
            "item_type": F.lit("answer"),
            "creation_date": epoch_to_date(F.col("creation_date")),
        }
    )


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Keep the most up-to-date row per question, tag and day, counting input rows in ``copies``.

    Duplicates are rare, so aggregating before the shuffle would sort every row for little benefit.
    The result is range-partitioned by day and can be written by day without another shuffle.
    """
    date_columns = ["last_activity_date", "last_edit_date", "creation_date"]
    value_columns = ["title", "view_count", *reversed(date_columns)]
    sort_keys = [
        *desc_numeric_sort_keys(F.col("view_count")),
        *(key for name in date_columns for key in desc_date_sort_keys(F.col(name))),
        F.col("title").isNull(),
    ]
    key = ["snapshot_date", "queried_tag", "question_id"]
    cores = questions.sparkSession.sparkContext.defaultParallelism
    return (
        questions.repartitionByRange(
            max(cores, questions.count() // ROWS_PER_RANGE + 1), *key
        )
        .groupBy(*key)
        .agg(
            winner(sort_keys, value_columns).alias("best"), F.count("*").alias("copies")
        )
        .select(*key, *(f"best.{name}" for name in value_columns), "copies")
    )


def audit_snapshots(
    questions: DataFrame,
    answers: DataFrame,
    watchlist: DataFrame,
    start_date: date | None,
    end_date: date | None,
) -> DataFrame:
    """Report row counts, duplicates and gaps for each watched tag on each day of a date range."""
    days = F.sequence(F.lit(start_date).cast("date"), F.lit(end_date).cast("date"))
    calendar = watchlist.distinct().select(
        F.col("tag").alias("queried_tag"), F.explode(days).alias("snapshot_date")
    )

    def count_rows(
        history: DataFrame, post_type: str, id_column: str, *aggs: Column
    ) -> DataFrame:
        row_count = F.count("*")
        duplicate_count = (row_count - F.count_distinct(id_column)).alias(
            f"{post_type}_repeats"
        )
        per_snapshot = filter_by_watchlist(history, watchlist).groupBy(*SNAPSHOT_KEYS)
        return per_snapshot.agg(
            row_count.alias(f"{post_type}_rows"), duplicate_count, *aggs
        )

    null_views = F.count_if(F.col("view_count").isNull()).alias("null_views")
    audit = (
        calendar.join(
            count_rows(questions, "question", "question_id", null_views),
            SNAPSHOT_KEYS,
            "left",
        )
        .join(count_rows(answers, "answer", "post_id"), SNAPSHOT_KEYS, "left")
        .fillna(0)
    )
    day = F.col("snapshot_date")
    tag_window = Window.partitionBy("queried_tag")
    stored_day = F.when(F.col("question_rows") > 0, day)
    in_range = day.between(
        F.min(stored_day).over(tag_window), F.max(stored_day).over(tag_window)
    )
    is_gap = F.coalesce(stored_day.isNull() & in_range, F.lit(False))
    return audit.withColumn("is_gap", is_gap).withColumnRenamed("queried_tag", "tag")


def get_daily_titles(questions: DataFrame) -> DataFrame:
    """Return the minimum ``title`` by code point per question, tag and day, or null if none."""
    return questions.groupBy(*SNAPSHOT_KEYS, "question_id").agg(
        F.min("title").alias("title")
    )


def build_change_log(questions: DataFrame) -> DataFrame:
    """Return the questions added, removed or retitled between consecutive snapshots of each tag."""
    tag_window = Window.partitionBy("queried_tag").orderBy("snapshot_date")
    calendar = materialize(
        questions.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumn("prev_date", F.lag("snapshot_date").over(tag_window))
        .withColumn("next_date", F.lead("snapshot_date").over(tag_window))
    )
    question_window = Window.partitionBy("queried_tag", "question_id").orderBy(
        "snapshot_date"
    )
    day = F.col("snapshot_date")
    prev_date = F.col("prev_date")
    next_date = F.col("next_date")
    observations = (
        get_daily_titles(questions)
        .join(broadcast_if_small(calendar), SNAPSHOT_KEYS)
        .withColumn("was_there", F.lag(day).over(question_window).eqNullSafe(prev_date))
        .withColumn("stays", F.lead(day).over(question_window).eqNullSafe(next_date))
        .withColumn("last_title", F.lag("title").over(question_window))
    )
    title = F.col("title")
    prev_title = F.col("last_title")
    null_title = F.lit(None).cast("string")
    is_retitled = prev_date.isNotNull() & ~prev_title.eqNullSafe(title)
    upsert = F.when(
        ~F.col("was_there"),
        _build_change_record("added", prev_date, day, null_title, title),
    ).when(
        is_retitled, _build_change_record("retitled", prev_date, day, prev_title, title)
    )
    removal = F.when(
        ~F.col("stays"),
        _build_change_record("removed", day, next_date, title, null_title),
    )
    changes = F.inline(F.array_compact(F.array(upsert, removal)))
    return observations.select("queried_tag", "question_id", changes).select(
        *SNAPSHOT_KEYS, "question_id", "prev_date", "change", "old_title", "new_title"
    )


def title_versions(questions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of question titles, with version numbers and validity dates."""
    daily = (
        questions.filter(F.col("title").isNotNull())
        .groupBy("question_id", "snapshot_date")
        .agg(F.min("title").alias("title"))
    )
    question_window = Window.partitionBy("question_id").orderBy("snapshot_date")
    versions = (
        daily.withColumn(
            "is_new", ~F.lag("title").over(question_window).eqNullSafe(F.col("title"))
        )
        .withColumn("version", F.count_if("is_new").over(question_window).cast("int"))
        .groupBy("question_id", "version", "title")
        .agg(
            F.min("snapshot_date").alias("valid_from"), F.count("*").alias("days_seen")
        )
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("question_id").orderBy("version")
    )
    return versions.select(
        "question_id",
        "version",
        "title",
        "valid_from",
        valid_to.alias("valid_to"),
        "days_seen",
    )


def get_latest_questions(questions: DataFrame) -> DataFrame:
    """Aggregate snapshot rows into the latest state of each question."""
    return _aggregate_latest_state(_aggregate_title_history(questions))


def merge_current(rows: DataFrame) -> DataFrame:
    """Merge batches of ``get_latest_questions`` output. Order and duplicates have no effect."""
    return _aggregate_latest_state(rows.withColumn("queried_tag", F.explode("tags")))


def _aggregate_title_history(questions: DataFrame) -> DataFrame:
    """Return the first day, last day and last day's maximum views per question, tag and title.

    The date and view count are encoded as one number for comparison. A struct would force Spark to
    sort each task's entire input, whereas hash aggregation keeps one entry per group.
    """

    def encode_date(day: Column) -> Column:
        return F.unix_date(day) * F.lit(Decimal(10**20))

    # Below the bigint range, so it compares lower than any count and is cast back to null.
    null_sentinel = F.lit(Decimal(-(10**19)))
    day = F.col("snapshot_date")
    max_encoded = F.max(encode_date(day) + F.coalesce("view_count", null_sentinel))
    return questions.groupBy("question_id", "queried_tag", "title").agg(
        F.min(day).alias("first_seen"),
        F.max(day).alias("last_seen"),
        (max_encoded - encode_date(F.max(day))).try_cast("bigint").alias("view_count"),
    )


def _aggregate_latest_state(observations: DataFrame) -> DataFrame:
    """Aggregate by tag first, so the list collected for each question has one entry per tag."""
    sort_keys = [
        *desc_date_sort_keys(F.col("last_seen")),
        *desc_numeric_sort_keys(F.col("view_count")),
        F.col("title").isNull(),
    ]
    per_tag = observations.groupBy("question_id", "queried_tag").agg(
        winner(sort_keys, ["title", "view_count", "last_seen"]).alias("best"),
        F.min("first_seen").alias("first_seen"),
    )
    per_question = per_tag.groupBy("question_id").agg(
        F.min("best").alias("best"),
        F.min("first_seen").alias("first_seen"),
        F.collect_list(F.struct("queried_tag", "best.last_seen")).alias("tags"),
    )
    current_tags = F.filter(
        "tags", lambda tag: tag["last_seen"] == F.col("best.last_seen")
    )
    return per_question.select(
        "question_id",
        "best.title",
        "best.view_count",
        F.sort_array(current_tags["queried_tag"]).alias("tags"),
        "first_seen",
        "best.last_seen",
    )


def _build_change_record(
    change_type: str, prev_date: Column, day: Column, old: Column, new: Column
) -> Column:
    return F.struct(
        F.lit(change_type).alias("change"),
        prev_date.alias("prev_date"),
        day.alias("snapshot_date"),
        old.alias("old_title"),
        new.alias("new_title"),
    )
