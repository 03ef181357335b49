"""Reports built from named catalog tables."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagtide.defaults import STAFF_MARKERS
from tagtide.execution import resolve_output_dir, run_concurrently
from tagtide.feeds import SEARCH_FEEDS, Feed
from tagtide.operators import community, trends
from tagtide.operators.reports import build_weekly_report
from tagtide.operators.snapshots import filter_by_watchlist
from tagtide.plans.community import COMMUNITY_SHARE, read_staff
from tagtide.plans.ingestion import load_history
from tagtide.plans.trends import QUESTION_DELTA, VIEW_DELTA, question_delta_series
from tagtide.schemas import WATCHLIST, TableSpec
from tagtide.sources.catalog import (
    register_table,
    get_catalog_table_name,
    resolve_folder_path,
    ensure_database,
    resolve_table_path,
)
from tagtide.sources.inputs import read_table
from tagtide.sources.tables import Table


def weekly_tag_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
    table_names: Mapping[str, str] | None = None,
    roster: Sequence[str] | None = None,
    markers: Sequence[str] = STAFF_MARKERS,
) -> DataFrame:
    """Refresh the catalog's history and metric tables, and report weekly metrics per watched tag.

    The tables are ``questions``, ``answers``, ``view_delta``, ``question_delta`` and
    ``community_share``, unless ``table_names`` maps them to other names. Each is created if absent.
    History tables are loaded incrementally, preserving snapshots crawled by ``daily_run``; metric
    tables are fully rebuilt. A missing ``database`` is created in the output folder, and its
    default name is derived from that folder. Returns one row per watched tag and Monday.
    """
    folder = resolve_folder_path(spark, resolve_output_dir(spark, output_dir))
    database = database or f"tagtide_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    catalog = ensure_database(spark, database, f"{folder}/{database.lower()}.db")

    def resolve_spec(spec: TableSpec) -> TableSpec:
        return replace(spec, name=(table_names or {}).get(spec.name, spec.name).lower())

    def overwrite_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        Table(spark, catalog, resolve_spec(spec)).overwrite(df)
        return read_table(spark, catalog, resolve_spec(spec))

    def sync_history(feed: Feed) -> DataFrame:
        spec = resolve_spec(feed.history)
        load_history(spark, data_dir, catalog, feed, stored_as=spec, with_crawls=False)
        register_table(
            spark,
            get_catalog_table_name(catalog, spec),
            spec,
            resolve_table_path(spark, catalog, spec),
        )
        return read_table(spark, catalog, spec)

    questions, answers = run_concurrently(
        spark, *(partial(sync_history, feed) for feed in SEARCH_FEEDS)
    )
    watchlist = read_table(spark, data_dir, WATCHLIST)
    view_deltas = trends.compute_view_deltas(
        trends.views_by_tag(filter_by_watchlist(questions, watchlist))
    )
    staff = read_staff(spark, data_dir, roster, markers)
    metric_series = run_concurrently(
        spark,
        lambda: overwrite_table(
            question_delta_series(questions, watchlist), QUESTION_DELTA
        ),
        partial(overwrite_table, view_deltas, VIEW_DELTA),
        partial(
            overwrite_table,
            community.compute_community_shares(
                community.answers_by_name(answers), staff
            ),
            COMMUNITY_SHARE,
        ),
    )
    return build_weekly_report(*metric_series)
