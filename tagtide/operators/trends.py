"""Compute changes in view and question counts between snapshots.

``view_count`` is cumulative, so it is differenced across days, never summed. Every operator first
aggregates the history to one row per key and day, which also reduces skew from hot tags or
questions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.functions.dates import DAYS_PER_WEEK
from tagtide.functions.numbers import abs_delta, percent, sum_or_zero
from tagtide.operators.ranking import top_per_group
from tagtide.operators.snapshots import SNAPSHOT_KEYS, align_snapshots


def totals_by_tag(questions: DataFrame) -> DataFrame:
    """Count rows as ``questions`` and sum ``views`` per tag and day, without deduplicating."""
    return questions.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("questions"), sum_or_zero("view_count").alias("views")
    )


def views_by_tag(questions: DataFrame) -> DataFrame:
    return totals_by_tag(questions).drop("questions")


def questions_by_tag(questions: DataFrame) -> DataFrame:
    return totals_by_tag(questions).drop("views")


def compute_view_deltas(totals: DataFrame) -> DataFrame:
    """Compute the absolute day-over-day change in ``views_by_tag``, keyed by the earlier date."""
    return align_snapshots(totals, ["queried_tag"], 1).select(
        F.col("queried_tag").alias("tag"),
        F.col("snapshot_date").alias("date"),
        "views",
        "next_views",
        abs_delta("next_views", "views").alias("delta"),
    )


def compute_question_deltas(counts: DataFrame) -> DataFrame:
    """Compute the absolute week-over-week change in ``questions_by_tag``.

    A tag with no rows a week later counts as 0, so callers should filter the result to rows whose
    ``snapshot_date`` (the later date) is a day on which snapshots were taken.
    """
    aligned = align_snapshots(
        counts, ["queried_tag"], DAYS_PER_WEEK, keep_unmatched=True
    )
    return aligned.fillna(0, "next_questions").select(
        F.col("queried_tag").alias("tag"),
        F.col("snapshot_date").alias("week_of"),
        abs_delta("next_questions", "questions").alias("question_delta"),
        F.col("next_questions").alias("total_to_date"),
        F.col("next_date").alias("snapshot_date"),
    )


def rank_tags_by_growth(questions: DataFrame) -> DataFrame:
    """Rank each day's tags by signed week-over-week view growth, deduplicating questions first.

    Each window partition holds one row per tag, so filter the input to watched tags.
    """
    totals = (
        questions.groupBy(*SNAPSHOT_KEYS, "question_id")
        .agg(F.max("view_count").alias("views"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.count("*").alias("questions"), sum_or_zero("views").alias("views"))
    )
    growth = (
        align_snapshots(totals, ["queried_tag"], DAYS_PER_WEEK)
        .withColumn("view_change", F.col("next_views") - F.col("views"))
        .select(
            F.col("queried_tag").alias("tag"),
            F.col("next_date").alias("snapshot_date"),
            F.col("next_questions").alias("questions"),
            F.col("next_views").alias("views"),
            (F.col("next_questions") - F.col("questions")).alias("question_change"),
            "view_change",
            percent("view_change", "views").alias("view_growth_pct"),
        )
    )
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        F.desc("view_growth_pct"), "tag"
    )
    return growth.withColumn("rank", F.row_number().over(rank_window))


def compute_delta_breakdown(questions: DataFrame) -> DataFrame:
    """Break down each tag's daily view change by added, removed and retained questions."""
    question_views = questions.groupBy(*SNAPSHOT_KEYS, "question_id").agg(
        sum_or_zero("view_count").alias("amount")
    )
    aligned = align_snapshots(
        question_views, ["queried_tag", "question_id"], 1, keep_unmatched=True
    )
    amount = F.col("amount")
    next_amount = F.col("next_amount")
    totals = aligned.groupBy(*SNAPSHOT_KEYS).agg(
        F.sum(amount).alias("views"),
        sum_or_zero(next_amount).alias("carried_views"),
        sum_or_zero(F.when(next_amount.isNull(), amount)).alias("departed_views"),
        sum_or_zero(next_amount - amount).alias("stayed_change"),
    )
    return align_snapshots(totals, ["queried_tag"], 1).select(
        F.col("queried_tag").alias("tag"),
        F.col("snapshot_date").alias("date"),
        (F.col("next_views") - F.col("carried_views")).alias("arrived_views"),
        "departed_views",
        "stayed_change",
        (F.col("next_views") - F.col("views")).alias("net_change"),
    )


def find_trending_questions(questions: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` questions per tag and day by views gained since the previous day.

    Titles account for most of the data, so they are kept out of the shuffles and joined back last.
    """
    key_cols = [*SNAPSHOT_KEYS, "question_id"]
    daily_views = questions.groupBy(*key_cols).agg(F.max("view_count").alias("views"))
    gains = align_snapshots(daily_views, ["queried_tag", "question_id"], 1).select(
        "queried_tag",
        F.col("next_date").alias("snapshot_date"),
        "question_id",
        F.col("next_views").alias("views"),
        (F.col("next_views") - F.col("views")).alias("gain"),
    )
    positive_gains = gains.filter(F.col("gain") > 0)
    top_questions = materialize(
        top_per_group(positive_gains, SNAPSHOT_KEYS, [F.desc("gain"), "question_id"], k)
    )
    return (
        questions.join(broadcast_if_small(top_questions), key_cols)
        .groupBy(*top_questions.columns)
        .agg(F.min("title").alias("title"))
        .select(*SNAPSHOT_KEYS, "rank", "question_id", "title", "views", "gain")
    )


def compute_question_view_gains(questions: DataFrame, lag_days: int) -> DataFrame:
    """Compute each question's signed view ``gain`` over ``lag_days`` from ``date``, across tags."""
    daily_views = (
        questions.filter(F.col("view_count").isNotNull())
        .groupBy("question_id", "snapshot_date")
        .agg(F.max("view_count").alias("views"))
    )
    return align_snapshots(daily_views, ["question_id"], lag_days).select(
        "question_id",
        F.col("snapshot_date").alias("date"),
        (F.col("next_views") - F.col("views")).alias("gain"),
    )


def count_questions_by_period(questions: DataFrame) -> DataFrame:
    """Count the questions asked per tag in each week and year, with running totals."""
    creation_dates = (
        questions.filter(F.col("creation_date").isNotNull())
        .groupBy("queried_tag", "question_id")
        .agg(F.min("creation_date").alias("asked_on"))
    )
    period_starts = F.create_map(
        F.lit("week"),
        F.trunc("asked_on", "week"),
        F.lit("year"),
        F.trunc("asked_on", "year"),
    )
    period_counts = (
        creation_dates.select(
            "queried_tag", F.explode(period_starts).alias("grain", "period_start")
        )
        .groupBy("queried_tag", "grain", "period_start")
        .agg(F.count("*").alias("asked"))
    )
    cumulative_window = Window.partitionBy("queried_tag", "grain").orderBy(
        "period_start"
    )
    return period_counts.withColumn(
        "asked_to_date", F.sum("asked").over(cumulative_window)
    )


def compute_tag_overlap(questions: DataFrame) -> DataFrame:
    """Compute the shared question count and Jaccard similarity per tag pair and day.

    To avoid a self-join, questions are first counted by tag combination. Each combination's count
    then contributes to every tag pair it contains.
    """
    combinations = materialize(
        questions.groupBy("snapshot_date", "question_id")
        .agg(F.sort_array(F.collect_set("queried_tag")).alias("tags"))
        .groupBy("snapshot_date", "tags")
        .agg(F.count("*").alias("questions"))
    )
    exploded = combinations.select("*", F.posexplode("tags").alias("place", "tag_a"))
    remaining_tags = F.slice("tags", F.col("place") + 2, F.size("tags"))
    pair_counts = (
        exploded.withColumn("tag_b", F.explode(remaining_tags))
        .groupBy("snapshot_date", "tag_a", "tag_b")
        .agg(F.sum("questions").alias("shared"))
    )
    sizes = exploded.groupBy("snapshot_date", "tag_a").agg(
        F.sum("questions").alias("questions_a")
    )
    union_size = F.col("questions_a") + F.col("questions_b") - F.col("shared")
    return (
        pair_counts.join(sizes, ["snapshot_date", "tag_a"])
        .join(
            sizes.toDF("snapshot_date", "tag_b", "questions_b"),
            ["snapshot_date", "tag_b"],
        )
        .select(
            "snapshot_date", "tag_a", "tag_b", "shared", "questions_a", "questions_b"
        )
        .withColumn("jaccard", F.col("shared") / union_size)
    )
