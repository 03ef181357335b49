"""Tests for jobs that read and write catalog tables."""

from tagtide.plans.daily import daily_run
from tagtide.plans.daily_sql import DAILY_RUN
from tagtide.plans.reports import weekly_tag_report
from tagtide.plans.trends import daily_view_delta
from tagtide.schemas import WATCHLIST
from tagtide.sources.catalog import ensure_database
from tagtide.sources.inputs import read_table
from tests.compare import assert_matches_sql, rows
from tests.tables import single_column_rows, day, write_tables


def test_daily_jobs_read_and_write_catalog_tables(spark, odd_dir, out):
    catalog = ensure_database(spark, "daily_jobs", f"{out}/with space")
    metrics_df = daily_run(spark, odd_dir, catalog)
    assert_matches_sql(metrics_df, DAILY_RUN, odd_dir)
    deltas = rows(metrics_df.filter("view_delta IS NOT NULL"), "tag", "view_delta")
    assert rows(spark.table("daily_jobs.view_delta"), "tag", "delta") == deltas

    read_table(spark, odd_dir, WATCHLIST).write.saveAsTable("daily_jobs.watchlist")
    backfill_df = daily_view_delta(spark, catalog, catalog, day=day(2))
    assert rows(backfill_df) == rows(daily_view_delta(spark, odd_dir, day=day(2)))
    assert set(rows(spark.table("DAILY_JOBS.View_Delta"), "date")) == {
        (day(1),),
        (day(9),),
    }

    questions_before = rows(spark.table("daily_jobs.questions"))
    weekly_tag_report(spark, odd_dir, database="daily_jobs")
    assert rows(spark.table("daily_jobs.questions")) == questions_before


def test_weekly_report_uses_custom_table_names(spark, tmp_path, out):
    def make_snapshots(column: str, values: dict[int, list]) -> list[dict]:
        base_row = {"queried_tag": "tag"}
        return [
            base_row | {column: v, "snapshot_date": day(n)}
            for n in values
            for v in values[n]
        ]

    data_dir = write_tables(
        tmp_path / "in",
        questions=make_snapshots(
            "view_count", {1: [10], 2: [7], 4: [50], 7: [60], 8: [61, 1], 9: [99]}
        ),
        answers=make_snapshots(
            "owner_display_name", {1: ["ann"], 8: ["ann", "ACME", "ACME", "ACME"]}
        ),
        watchlist=single_column_rows("tag", ["tag", "tag"]),
    )
    options = {
        "database": "Weekly",
        "table_names": {"questions": "Asked", "view_delta": "Views"},
    }
    for should_drop_table in (False, False, True):
        if should_drop_table:
            spark.sql("DROP TABLE weekly.asked")
        assert rows(weekly_tag_report(spark, data_dir, out, **options)) == [
            ("tag", day(8), day(1), 1, 2, 5, 2, 25.0, 50.0, 1, 100.0)
        ]
    assert (
        spark.table("weekly.asked").count(),
        spark.table("WEEKLY.VIEWS").count(),
    ) == (7, 3)
