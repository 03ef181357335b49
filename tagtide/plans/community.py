"""Jobs that compare answer activity between the community and the vendor's staff.

Each takes a ``roster`` of staff names, by default the ``staff_roster`` table, and ``markers``,
the display name substrings that identify staff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import MAIN_TAG, STAFF_MARKERS
from tagtide.execution import resolve_output_dir
from tagtide.operators import community
from tagtide.operators.community import Staff
from tagtide.operators.snapshots import filter_by_snapshot_dates, filter_by_tags
from tagtide.schemas import ANSWERS, QUESTION_TEXTS, QUESTIONS, STAFF_ROSTER, TableSpec
from tagtide.sources.inputs import latest_stored_day, read_table
from tagtide.sources.tables import Table, store

# Schema shared by the daily, backfill and streaming jobs.
COMMUNITY_SHARE = TableSpec(
    "community_share",
    "date date, tag string, answers bigint, community_answers bigint, answerers bigint, "
    "community_answerers bigint, pct_community_answers double, pct_community_answerers double",
    partition_by="date",
)
HEADLINE_METRICS = [
    "pct_community_answerers",
    "pct_community_answers",
    "community_answerers",
]


def community_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
    tag: str = MAIN_TAG,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Compute and store the community's share of answers and answerers for one tag.

    ``day`` is the run date and defaults to the latest snapshot date. The result overwrites the
    row for that date and tag in the ``community_share`` table.
    """
    answers = read_table(spark, data_dir, ANSWERS)
    day = day or latest_stored_day(spark, data_dir, ANSWERS)
    name_counts = community.answers_by_name(
        filter_by_tags(filter_by_snapshot_dates(answers, day), [tag])
    )
    share = community.compute_community_shares(
        name_counts, read_staff(spark, data_dir, roster, markers)
    )
    tags = spark.range(1).select(F.lit(tag).alias("tag"))
    stored_shares = record_shares(
        share, tags, day, resolve_output_dir(spark, output_dir)
    )
    return stored_shares.filter(F.col("tag") == tag).select(
        "date", "tag", *HEADLINE_METRICS
    )


def community_share_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Rebuild the ``community_share`` table for every tag and day from one scan of the history."""
    name_counts = community.answers_by_name(read_table(spark, data_dir, ANSWERS))
    shares = community.compute_community_shares(
        name_counts, read_staff(spark, data_dir, roster, markers)
    )
    return store(shares, resolve_output_dir(spark, output_dir), COMMUNITY_SHARE)


def community_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Return the answer history, excluding staff and authors with no display name."""
    staff = read_staff(spark, data_dir, roster, markers)
    return staff.exclude(read_table(spark, data_dir, ANSWERS)).drop(
        "item_type", "creation_date"
    )


def top_answerers(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    top: int = 10,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Return the top community answerers and the top staff answerers per tag for one day."""
    answers = read_table(spark, data_dir, ANSWERS)
    snapshot = filter_by_snapshot_dates(
        answers, day or latest_stored_day(spark, data_dir, ANSWERS)
    )
    return community.get_top_answerers(
        snapshot, read_staff(spark, data_dir, roster, markers), top
    )


def answerer_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared and changed display names, which make answerer counts by name and ID differ."""
    return community.find_name_conflicts(read_table(spark, data_dir, ANSWERS))


def answer_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Count questions answered by the community, staff, both or neither, per tag and day."""
    return community.compute_answer_coverage(
        read_table(spark, data_dir, QUESTIONS),
        read_table(spark, data_dir, ANSWERS),
        read_staff(spark, data_dir, roster, markers),
    )


def first_answer_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Compare time to first answer between the community and staff for each tag."""
    return community.compute_time_to_first_answer(
        read_table(spark, data_dir, QUESTION_TEXTS),
        read_table(spark, data_dir, ANSWERS),
        read_staff(spark, data_dir, roster, markers),
    )


def answerer_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Count the community answerers gained, retained and lost per tag, week over week."""
    staff = read_staff(spark, data_dir, roster, markers)
    return community.compute_answerer_turnover(
        read_table(spark, data_dir, ANSWERS), staff
    )


def record_shares(
    shares: DataFrame, tags: DataFrame, day: date | None, folder: str
) -> DataFrame:
    """Overwrite only the rows for ``tags`` on ``day`` and return that day's full partition."""
    table = Table(shares.sparkSession, folder, COMMUNITY_SHARE)
    table.replace_scope(
        shares, tags.select(F.lit(day).cast("date").alias("date"), "tag")
    )
    return table.read([day])


def read_staff(
    spark: SparkSession,
    data_dir: str,
    roster: Sequence[str] | None,
    markers: Sequence[str],
) -> Staff:
    if roster is None:
        return Staff(read_table(spark, data_dir, STAFF_ROSTER), markers)
    return Staff(
        spark.createDataFrame([(name,) for name in roster], STAFF_ROSTER.ddl), markers
    )
