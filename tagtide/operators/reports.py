"""Reports that join the metric time series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_weekly_report(
    question_deltas: DataFrame, view_deltas: DataFrame, shares: DataFrame
) -> DataFrame:
    """Report each tag's Monday-to-Monday growth and its community share at week start and end.

    ``view_delta`` is the sum of the week's unsigned daily deltas, and ``view_days`` is their count.
    """

    def filter_mondays(df: DataFrame, date_col: str) -> DataFrame:
        return df.filter(F.weekday(date_col) == 0)

    week_start = F.date_sub("date", F.weekday("date")).alias("week_of")
    weekly_views = view_deltas.groupBy("tag", week_start).agg(
        F.sum("delta").alias("view_delta"),
        F.count("delta").cast("int").alias("view_days"),
    )
    metric_cols = [
        "pct_community_answers",
        "pct_community_answerers",
        "community_answerers",
    ]
    end_shares = filter_mondays(shares, "date").select(
        "tag", F.col("date").alias("snapshot_date"), *metric_cols
    )
    start_shares = end_shares.select(
        "tag",
        F.col("snapshot_date").alias("week_of"),
        F.col("pct_community_answers").alias("prev_pct_community_answers"),
    )
    return (
        filter_mondays(question_deltas, "snapshot_date")
        .join(weekly_views, ["tag", "week_of"], "left")
        .join(start_shares, ["tag", "week_of"], "left")
        .join(end_shares, ["tag", "snapshot_date"], "left")
        .fillna(0, ["view_days"])
        .select(
            "tag",
            "snapshot_date",
            "week_of",
            "question_delta",
            "total_to_date",
            "view_delta",
            "view_days",
            *metric_cols,
            "prev_pct_community_answers",
        )
    )
