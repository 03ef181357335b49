"""Jobs that compute approximate metrics with bounded error using fixed-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.execution import resolve_output_dir
from tagtide.functions.dates import DAYS_PER_WEEK
from tagtide.operators import sketches
from tagtide.plans.text import term_counts
from tagtide.schemas import ANSWERS, QUESTIONS, TableSpec
from tagtide.sources.inputs import read_table
from tagtide.sources.tables import store

ANSWERER_SKETCHES = TableSpec(
    "answerer_sketches",
    "queried_tag string, snapshot_date date, answers bigint, sketch binary",
    partition_by="snapshot_date",
)
VIEW_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_answerer_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each tag's distinct answerers per day and over the trailing week.

    Daily sketches are stored in ``answerer_sketches`` so that ``estimate_answerers_between`` can
    estimate any other date range without rescanning the history.
    """
    daily_sketches = sketches.answerer_sketches(read_table(spark, data_dir, ANSWERS))
    stored_sketches = store(
        daily_sketches, resolve_output_dir(spark, output_dir), ANSWERER_SKETCHES
    )
    estimates = sketches.estimate_rolling_answerers(stored_sketches, DAYS_PER_WEEK)
    return estimates.withColumnRenamed("span_answerers", "week_answerers")


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 view counts per tag and day."""
    return sketches.estimate_view_quantiles(
        read_table(spark, data_dir, QUESTIONS), VIEW_QUANTILES
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, *, share: float = 0.001
) -> DataFrame:
    """Find stop word candidates: words that make up at least ``share`` of all body tokens."""
    return sketches.find_heavy_hitters(term_counts(spark, data_dir), share)
