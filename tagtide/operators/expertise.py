"""Profile answerers' expertise by their top tags. Answerers are keyed by user ID for lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.feeds import TOP_TAG_ITEM_TYPE
from tagtide.functions.numbers import percent, integer_divide
from tagtide.functions.requests import build_top_tags_request
from tagtide.operators.crawls import (
    flatten_items,
    get_valid_fetches,
    with_parsed_response,
)
from tagtide.operators.ranking import (
    add_global_row_number,
    add_group_row_number,
    top_per_group,
)

NUM_TOP_TAGS = 3


def get_distinct_answerers(answers: DataFrame, *group_columns: str) -> DataFrame:
    """Return the distinct non-null ``user_id`` values, optionally per ``group_columns``."""
    users = answers.select(*group_columns, F.col("owner_user_id").alias("user_id"))
    return users.filter(F.col("user_id").isNotNull()).distinct()


def get_valid_lookups(responses: DataFrame) -> DataFrame:
    return get_valid_fetches(responses, TOP_TAG_ITEM_TYPE).select(
        "user_id", "fetch_id", "items"
    )


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return each user's latest lookup from ``get_valid_lookups``, ignoring later failures."""
    return lookups.groupBy("user_id").agg(
        F.max("fetch_id").alias("fetch_id"),
        F.max_by("items", "fetch_id").alias("items"),
    )


def extract_lookup_tags(lookups: DataFrame) -> DataFrame:
    """Extract non-null tags from ``latest_lookups``, ranked by their position in the response."""
    return (
        flatten_items(lookups)
        .filter(F.col("tag_name").isNotNull())
        .select("user_id", F.col("item_no").alias("rank"), "tag_name", "answer_score")
    )


def get_top_tags_by_score(scores: DataFrame, k: int = NUM_TOP_TAGS) -> DataFrame:
    """Return each user's top ``k`` tags from bulk scores, in the ``extract_lookup_tags`` schema."""
    max_scores = scores.groupBy("user_id", "tag_name").agg(
        F.max("answer_score").alias("answer_score")
    )
    ranked = top_per_group(
        max_scores, ["user_id"], [F.desc("answer_score"), "tag_name"], k
    )
    return ranked.select("user_id", "rank", "tag_name", "answer_score")


def tag_histogram(users: DataFrame, top_tags: DataFrame) -> DataFrame:
    """Count how many of the given users have each ``tag`` as a top tag."""
    return (
        top_tags.join(users, "user_id", "left_semi")
        .groupBy(F.col("tag_name").alias("tag"))
        .agg(F.count_distinct("user_id").alias("count"))
    )


def rank_tags(histogram: DataFrame) -> DataFrame:
    numbered = add_global_row_number(histogram, [F.desc("count"), "tag"], "position")
    return numbered.withColumn("position", (F.col("position") + 1).cast("int"))


def build_tag_profiles(answers: DataFrame, top_tags: DataFrame) -> DataFrame:
    """Return the top tags of each queried tag's answerers, with their percentage and rank."""
    answerers = get_distinct_answerers(answers, "queried_tag")
    counts = (
        answerers.join(top_tags, "user_id")
        .groupBy("queried_tag", F.col("tag_name").alias("top_tag"))
        .agg(F.count("*").alias("users"))
    )
    ranked = add_group_row_number(
        counts, ["queried_tag"], [F.desc("users"), "top_tag"], "place"
    )
    answerer_counts = answerers.groupBy("queried_tag").agg(
        F.count("*").alias("answerers")
    )
    return ranked.join(answerer_counts, "queried_tag").select(
        "queried_tag",
        "top_tag",
        "users",
        percent("users", "answerers").alias("pct_of_answerers"),
        (F.col("place") + 1).cast("int").alias("rank"),
    )


def get_pending_users(users: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the users who have no valid response yet."""
    return users.join(
        get_valid_lookups(responses).select("user_id").distinct(),
        "user_id",
        "left_anti",
    )


def schedule_lookups(users: DataFrame, quota: int) -> DataFrame:
    """Assign each user, in ascending ID order, a day and a slot within the daily ``quota``."""
    request = build_top_tags_request(F.col("user_id")).alias("request_path")
    return _assign_quota_slots(users, ["user_id"], quota).select(
        "user_id", "day_no", "slot", request
    )


def build_request_log(requests: DataFrame, quota: int) -> DataFrame:
    """Assign ingested lookups days and slots by ``attempt`` and user ID, with their tags if valid."""
    tags = F.array_compact(F.col("items")["tag_name"]).alias("top_tags")
    parsed = with_parsed_response(requests, TOP_TAG_ITEM_TYPE).select(
        "user_id", "attempt", "outcome", tags
    )
    scheduled = _assign_quota_slots(parsed, ["attempt", "user_id"], quota)
    return scheduled.select(
        "user_id", "attempt", "day_no", "slot", "outcome", "top_tags"
    )


def get_answerer_observations(answers: DataFrame) -> DataFrame:
    """Convert each answer with a known user into an observation for ``merge_sightings``."""
    return answers.filter(F.col("owner_user_id").isNotNull()).select(
        F.col("owner_user_id").alias("user_id"),
        F.col("snapshot_date").alias("first_seen"),
        F.col("queried_tag").alias("first_tag"),
        F.col("snapshot_date").alias("last_seen"),
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Merge observations into one row per user. Incremental merges match a full recomputation."""
    merged = sightings.groupBy("user_id").agg(
        F.min(F.struct("first_seen", "first_tag")).alias("debut"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("user_id", "debut.*", "last_seen")


def _assign_quota_slots(df: DataFrame, sort_keys: list[str], quota: int) -> DataFrame:
    slot = (F.col("place") % quota).cast("int")
    numbered = add_global_row_number(df, sort_keys, "place")
    return numbered.withColumns(
        {"day_no": integer_divide("place", quota), "slot": slot}
    )
