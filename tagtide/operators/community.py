"""Metrics comparing answers from the community with answers from vendor staff.

Answerers are identified by exact display name, so users who share a name are merged and a renamed
user counts as a new answerer.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.defaults import STAFF_MARKERS
from tagtide.execution import broadcast_if_small, materialize
from tagtide.functions.dates import DAYS_PER_WEEK
from tagtide.functions.numbers import percent, sum_or_zero
from tagtide.operators.batches import union_batches
from tagtide.operators.ranking import exact_percentiles, top_per_group
from tagtide.operators.snapshots import SNAPSHOT_KEYS, align_snapshots

COMMUNITY, STAFF = "community", "staff"
NAME = "owner_display_name"


@dataclass(frozen=True)
class Staff:
    """Classifies a display name as staff if it is in ``roster`` or contains a marker."""

    roster: DataFrame
    markers: Collection[str] = STAFF_MARKERS

    def with_side(self, answers: DataFrame) -> DataFrame:
        """Add the author's ``side``: staff, community, or null if the display name is null."""
        staff_names = self.roster.select(
            F.col("display_name").alias("listed_name")
        ).distinct()
        name = F.col(NAME)
        is_staff = reduce(
            or_, map(name.contains, self.markers), F.col("listed_name").isNotNull()
        )
        side = F.when(is_staff, STAFF).when(name.isNotNull(), COMMUNITY)
        joined = answers.join(
            broadcast_if_small(staff_names), name == F.col("listed_name"), "left"
        )
        return joined.withColumn("side", side).drop("listed_name")

    def exclude(self, answers: DataFrame) -> DataFrame:
        """Return community answers, excluding staff and null display names."""
        return self.with_side(answers).filter(_is_side(COMMUNITY)).drop("side")


def answers_by_name(answers: DataFrame) -> DataFrame:
    """Count rows as ``answers`` per tag, day and display name, including null names."""
    return answers.groupBy(*SNAPSHOT_KEYS, NAME).agg(F.count("*").alias("answers"))


def compute_community_shares(name_counts: DataFrame, staff: Staff) -> DataFrame:
    """Compute the community's share of answers and answerers per tag and day.

    ``name_counts`` is the output of ``answers_by_name``.
    """
    counts = (
        staff.with_side(name_counts)
        .groupBy(
            F.col("snapshot_date").alias("date"), F.col("queried_tag").alias("tag")
        )
        .agg(
            F.sum("answers").alias("answers"),
            sum_or_zero(F.when(_is_side(COMMUNITY), F.col("answers"))).alias(
                "community_answers"
            ),
            F.count(NAME).alias("answerers"),
            F.count_if(_is_side(COMMUNITY)).alias("community_answerers"),
        )
    )
    return counts.select(
        "*",
        percent("community_answers", "answers").alias("pct_community_answers"),
        percent("community_answerers", "answerers").alias("pct_community_answerers"),
    )


def get_top_answerers(answers: DataFrame, staff: Staff, k: int) -> DataFrame:
    """Return the top ``k`` answerers per tag and side, ranked by distinct answer count."""
    post_count = F.count_distinct("post_id")
    per_name = answers.groupBy("queried_tag", NAME).agg(post_count.alias("answers"))
    per_tag = answers.groupBy("queried_tag").agg(post_count.alias("tag_answers"))
    answerers = staff.with_side(per_name.filter(F.col(NAME).isNotNull()))
    top_answerers = top_per_group(
        answerers, ["queried_tag", "side"], [F.desc("answers"), NAME], k
    )
    return top_answerers.join(per_tag, "queried_tag").select(
        "queried_tag",
        "side",
        "rank",
        F.col(NAME).alias("display_name"),
        "answers",
        percent("answers", "tag_answers").alias("pct_of_tag"),
    )


def find_name_conflicts(answers: DataFrame) -> DataFrame:
    """Return (user id, name) pairs where the name is shared or the user has multiple names."""
    pairs = materialize(
        answers.dropna(subset=["owner_user_id", NAME])
        .groupBy(
            F.col("owner_user_id").alias("user_id"), F.col(NAME).alias("display_name")
        )
        .agg(
            F.min("snapshot_date").alias("first_seen"),
            F.max("snapshot_date").alias("last_seen"),
            F.count_distinct("post_id").alias("posts"),
        )
    )

    def count_duplicates(key: str, count_col: str) -> DataFrame:
        """Count the pairs for each ``key`` value that occurs more than once.

        The counts are joined back because a window would send a common name's rows to one task.
        """
        key_counts = pairs.groupBy(key).agg(F.count("*").alias(count_col))
        return broadcast_if_small(materialize(key_counts.filter(F.col(count_col) > 1)))

    count_cols = ["users_with_name", "names_of_user"]
    return (
        pairs.join(
            count_duplicates("display_name", "users_with_name"), "display_name", "left"
        )
        .join(count_duplicates("user_id", "names_of_user"), "user_id", "left")
        .dropna(how="all", subset=count_cols)
        .fillna(1, count_cols)
        .select(
            "user_id", "display_name", *count_cols, "first_seen", "last_seen", "posts"
        )
    )


def compute_answer_coverage(
    questions: DataFrame, answers: DataFrame, staff: Staff
) -> DataFrame:
    """Count questions by who answered them, for each tag and day present in both histories.

    The histories are unioned and aggregated instead of joined, so a question with a very large
    number of answers benefits from map-side aggregation.
    """
    keys = [*SNAPSHOT_KEYS, "question_id"]
    flags = ["asked", "answered", "by_community", "by_staff"]
    combined = union_batches(
        questions.select(*keys, F.lit(True).alias("asked")),
        staff.with_side(answers).select(
            *keys,
            F.lit(True).alias("answered"),
            _is_side(COMMUNITY).alias("by_community"),
            _is_side(STAFF).alias("by_staff"),
        ),
    ).fillna(False, flags)
    per_question = combined.groupBy(*keys).agg(
        *(F.bool_or(flag).alias(flag) for flag in flags)
    )
    asked, answered, by_community, by_staff = map(F.col, flags)
    per_snapshot = per_question.groupBy(*SNAPSHOT_KEYS).agg(
        F.bool_or(answered).alias("has_answers"),
        F.count_if(asked).alias("questions"),
        F.count_if(asked & ~answered).alias("unanswered"),
        F.count_if(asked & answered & ~by_community & ~by_staff).alias("unknown_only"),
        F.count_if(asked & by_community & ~by_staff).alias("community_only"),
        F.count_if(asked & ~by_community & by_staff).alias("staff_only"),
        F.count_if(asked & by_community & by_staff).alias("both_sides"),
    )
    return per_snapshot.filter(F.col("has_answers") & (F.col("questions") > 0)).drop(
        "has_answers"
    )


def compute_time_to_first_answer(
    texts: DataFrame, answers: DataFrame, staff: Staff
) -> DataFrame:
    """Compute the exact median and 90th percentile time to first answer per tag and side."""
    answer_times = (
        staff.with_side(answers.dropna(subset=[NAME, "creation_date"]))
        .select("question_id", "side", "creation_date")
        .distinct()
    )
    question_times = texts.select(
        "question_id", "tag", F.unix_seconds("created_at").alias("asked_at")
    )
    wait_times = (
        answer_times.join(question_times, "question_id")
        .withColumn("delay", F.try_subtract("creation_date", "asked_at"))
        .filter(F.col("delay") >= 0)
        .groupBy("tag", "side", "question_id")
        .agg(F.min("delay").alias("wait"))
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    summary = exact_percentiles(wait_times, ["tag", "side"], "wait", percentiles)
    return summary.withColumnRenamed("group_size", "questions")


def compute_answerer_turnover(answers: DataFrame, staff: Staff) -> DataFrame:
    """Count the community answerers gained, retained and lost per tag, week over week."""
    # Non-community rows collapse into one null member, so their snapshot date is not dropped.
    members = (
        staff.with_side(answers)
        .select(
            *SNAPSHOT_KEYS, F.when(_is_side(COMMUNITY), F.col(NAME)).alias("member")
        )
        .distinct()
        .withColumn("present", F.col("member").isNotNull())
    )
    aligned = align_snapshots(
        members, ["queried_tag", "member"], DAYS_PER_WEEK, keep_unmatched=True
    )
    member_counts = aligned.groupBy(*SNAPSHOT_KEYS).agg(
        F.count_if("present").alias("members"), F.count_if("next_present").alias("kept")
    )
    return align_snapshots(member_counts, ["queried_tag"], DAYS_PER_WEEK).select(
        "queried_tag",
        F.col("next_date").alias("snapshot_date"),
        (F.col("next_members") - F.col("kept")).alias("gained"),
        "kept",
        (F.col("members") - F.col("kept")).alias("lost"),
    )


def _is_side(side: str) -> Column:
    return F.col("side") == side
