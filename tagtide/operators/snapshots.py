"""Filtering and alignment of snapshots, the full daily copies of each tag's posts."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small
from tagtide.operators.batches import union_batches

# The columns that identify a snapshot.
SNAPSHOT_KEYS = ["queried_tag", "snapshot_date"]


def get_snapshot_date_range(*histories: DataFrame) -> tuple[date | None, date | None]:
    """Return the earliest and latest snapshot dates, or (None, None) if all inputs are empty."""
    dates = union_batches(*(history.select("snapshot_date") for history in histories))
    return tuple(dates.agg(F.min("snapshot_date"), F.max("snapshot_date")).first())


def get_latest_snapshot_date(*histories: DataFrame) -> date | None:
    return get_snapshot_date_range(*histories)[1]


def filter_by_snapshot_dates(history: DataFrame, *dates: date | None) -> DataFrame:
    """Filter to the given dates, passed as literals to enable partition pruning."""
    return history.filter(F.col("snapshot_date").isin(*dates))


def from_day(df: DataFrame, start_date: date | None) -> DataFrame:
    """Return rows on or after ``start_date``, or all rows if it is None."""
    return df if start_date is None else df.filter(F.col("snapshot_date") >= start_date)


def filter_by_tags(history: DataFrame, tags: Collection[str] | None) -> DataFrame:
    """Return rows for the given tags, or all rows if ``tags`` is None."""
    return (
        history
        if tags is None
        else history.filter(F.col("queried_tag").isin(list(tags)))
    )


def filter_by_watchlist(history: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter to tags on the watchlist. Repeated watchlist entries do not duplicate rows."""
    watched_tags = watchlist.select(F.col("tag").alias("queried_tag"))
    return history.join(broadcast_if_small(watched_tags), "queried_tag", "left_semi")


def align_snapshots(
    metrics: DataFrame, keys: Sequence[str], lag_days: int, keep_unmatched: bool = False
) -> DataFrame:
    """Add to each row the values for the same keys exactly ``lag_days`` later.

    ``metrics`` is unique on ``keys`` and ``snapshot_date``, so a window holds at most one row per
    calendar day. Each value column ``x`` gets a ``next_x`` column, and ``next_date`` is the later
    date. Date gaps are never filled: unmatched rows are dropped, or kept with null ``next_x``
    values if ``keep_unmatched`` is set.
    """
    value_cols = [
        name for name in metrics.columns if name not in (*keys, "snapshot_date")
    ]
    next_date_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("snapshot_date"))
        .rangeBetween(lag_days, lag_days)
    )
    aligned = metrics.select(
        "*",
        F.date_add("snapshot_date", lag_days).alias("next_date"),
        F.count("*").over(next_date_window).alias("matches"),
        *(
            F.first(name).over(next_date_window).alias(f"next_{name}")
            for name in value_cols
        ),
    )
    return (aligned if keep_unmatched else aligned.filter(F.col("matches") > 0)).drop(
        "matches"
    )
