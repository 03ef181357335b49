"""Approximate aggregations using fixed-size sketches, built per task and merged by Spark."""

from collections.abc import Iterator, Mapping
from datetime import date
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.operators.community import NAME
from tagtide.operators.snapshots import SNAPSHOT_KEYS

# 2**14 registers give a standard error of 0.8%.
HLL_BITS = 14
# This size keeps the rank error of a quantile below 0.1%.
KLL_SIZE = 4096


def answerer_sketches(answers: DataFrame) -> DataFrame:
    """Compute the exact ``answers`` count and a HyperLogLog ``sketch`` of names per tag and day."""
    # The sketch ignores empty strings, so add a prefix to count empty names too.
    prefixed_name = F.concat(F.lit(":"), F.col(NAME))
    return answers.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("answers"),
        F.hll_sketch_agg(prefixed_name, HLL_BITS).alias("sketch"),
    )


def estimate_rolling_answerers(sketches: DataFrame, window_days: int) -> DataFrame:
    """Estimate each tag's distinct answerers per day and over the trailing ``window_days``."""
    snapshot_date = F.col("snapshot_date")
    window_end = F.explode(
        F.sequence(snapshot_date, F.date_add(snapshot_date, window_days - 1))
    )
    is_window_end = snapshot_date == F.col("last_day")
    return (
        sketches.withColumn("last_day", window_end)
        .groupBy("queried_tag", "last_day")
        .agg(
            F.max(F.when(is_window_end, F.col("answers"))).alias("answers"),
            F.max(F.when(is_window_end, F.hll_sketch_estimate("sketch"))).alias(
                "day_answerers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("span_answerers"),
        )
        .where(F.col("answers").isNotNull())
        .withColumnRenamed("last_day", "snapshot_date")
    )


def estimate_answerers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each tag's distinct ``answerers`` over an inclusive date range."""
    sketches_in_range = sketches.where(
        F.col("snapshot_date").between(start_date, end_date)
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches_in_range.groupBy("queried_tag").agg(estimate.alias("answerers"))


def estimate_view_quantiles(
    questions: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    """Estimate view count quantiles per tag and day, with ``n``, the number of non-null values.

    Unlike ``percentile_approx``, a KLL sketch preserves the full precision of 64-bit values.
    """
    sketches = questions.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("view_count").alias("n"),
        F.kll_sketch_agg_bigint("view_count", KLL_SIZE).alias("sketch"),
    )
    estimates = {
        name: F.when(
            F.col("n") > 0, F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
        )
        for name, quantile in quantiles.items()
    }
    return sketches.withColumns(estimates).drop("sketch")


def find_heavy_hitters(counts: DataFrame, min_share: float) -> DataFrame:
    """Return all words with at least ``min_share`` of ``term_counts``, and none below half of that.

    Each task keeps a Misra-Gries summary, so the long tail of rare words is never shuffled.
    The merged ``occurrences`` undercount by at most ``min_share * total_words / 8``.
    """
    capacity = ceil(8 / min_share)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters = pd.Series(dtype=np.int64)
        word_count = 0
        for batch in batches:
            sums = (
                pa.table(batch)
                .group_by("term", use_threads=False)
                .aggregate([("tf", "sum")])
            )
            batch_counts = sums.to_pandas().set_index("term")["tf_sum"]
            word_count += int(batch_counts.sum())
            counters = (
                pd.concat([counters, batch_counts]).groupby(level=0, sort=False).sum()
            )
            if len(counters) > capacity:
                counters -= counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > 0]
        # A sentinel row with a null word holds the exact total.
        yield pa.record_batch(
            {
                "word": pa.array([*counters.index, None], pa.string()),
                "occurrences": pa.array([*counters, word_count], pa.int64()),
            }
        )

    summaries = counts.select("term", "tf").mapInArrow(
        summarize_partition, "word string, occurrences bigint"
    )
    merged = materialize(
        summaries.groupBy("word").agg(F.sum("occurrences").alias("occurrences"))
    )
    total_words = (
        merged.where(F.col("word").isNull()).agg(F.sum("occurrences")).first()[0] or 0
    )
    is_heavy_hitter = F.col("word").isNotNull() & (
        F.col("occurrences") >= 0.75 * min_share * total_words
    )
    return merged.where(is_heavy_hitter).withColumn(
        "total_words", F.lit(total_words).cast("long")
    )
