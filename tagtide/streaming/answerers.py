"""Streaming jobs that track answerers and their top-tag lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.feeds import TOP_TAG_ITEM_TYPE
from tagtide.operators import expertise
from tagtide.operators.snapshots import filter_by_snapshot_dates
from tagtide.schemas import ANSWERS, TOP_TAG_RESPONSES, TableSpec
from tagtide.sources.catalog import resolve_table_path
from tagtide.sources.inputs import latest_stored_day, read_table
from tagtide.streaming.runner import StreamJob, foreach_batch_writer

ANSWERER_REGISTER = TableSpec(
    "answerer_register",
    "user_id bigint, first_seen date, first_tag string, last_seen date",
)
LOOKUP_QUEUE = TableSpec("lookup_queue", "user_id bigint")
LATEST_LOOKUPS = TableSpec(
    "latest_lookups",
    f"user_id bigint, fetch_id bigint, items array<{TOP_TAG_ITEM_TYPE}>",
)
TAG_HISTOGRAM = TableSpec("tag_histogram", "tag string, count bigint")


def stream_new_answerers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert answerers into the register by id and add each to ``lookup_queue`` exactly once.

    The register stores each user's earliest and latest snapshot date, regardless of arrival order.
    """
    job = StreamJob(spark, data_dir, output_dir, files_per_batch, every)
    register = job.keyed(ANSWERER_REGISTER, expertise.merge_sightings)
    answers = job.read(ANSWERS)
    observations = expertise.get_answerer_observations(answers)
    queue_writer = expertise.get_distinct_answerers(answers).writeStream.format(
        "parquet"
    )
    job.run(
        answerer_register=foreach_batch_writer(
            observations, register.upsert, expertise.merge_sightings
        ),
        lookup_queue=queue_writer.option(
            "path", resolve_table_path(spark, job.output_dir, LOOKUP_QUEUE)
        ),
    )
    return register.read()


def stream_expertise(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the top-tag histogram for one day's answerers as lookups arrive.

    A user's newer valid lookup retracts the tags of the previous one. On startup, the histogram
    is rebuilt from all stored lookups, which also recovers from a partially applied batch. After
    that, each micro-batch applies only the count deltas for its own users.
    """
    job = StreamJob(spark, data_dir, output_dir, files_per_batch, every)
    lookups = job.keyed(LATEST_LOOKUPS, expertise.latest_lookups)
    histogram = job.table(TAG_HISTOGRAM)
    day = day or latest_stored_day(spark, data_dir, ANSWERS)
    snapshot = filter_by_snapshot_dates(read_table(spark, data_dir, ANSWERS), day)
    users = materialize(expertise.get_distinct_answerers(snapshot))

    def count_tags(user_lookups: DataFrame) -> DataFrame:
        return expertise.tag_histogram(
            users, expertise.extract_lookup_tags(user_lookups)
        )

    def update_histogram(batch: DataFrame) -> None:
        previous_lookups = materialize(lookups.read(batch.select("user_id")))
        updated_lookups = expertise.latest_lookups(previous_lookups.unionByName(batch))
        retractions = count_tags(previous_lookups).withColumn("count", -F.col("count"))
        counts = (
            histogram.read()
            .unionByName(retractions)
            .unionByName(count_tags(updated_lookups))
        )
        totals = materialize(counts.groupBy("tag").agg(F.sum("count").alias("count")))
        lookups.upsert(batch)
        histogram.overwrite(totals.filter(F.col("count") > 0))

    if lookups.exists():
        histogram.overwrite(count_tags(lookups.read()))
    responses = job.read(TOP_TAG_RESPONSES)
    job.run(
        tag_histogram=foreach_batch_writer(
            expertise.get_valid_lookups(responses), update_histogram
        )
    )
    return histogram.read()
