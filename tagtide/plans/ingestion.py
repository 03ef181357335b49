"""Jobs that ingest raw pages into snapshot tables.

When ``since`` is set, each job loads only the crawls for that date and later.
"""

import hashlib
from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import (
    broadcast_if_small,
    fits_one_task,
    has_low_parallelism,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from tagtide.feeds import CRAWL_KEYS, EXCERPT_FEED, QUESTION_FEED, Feed
from tagtide.functions.numbers import sum_or_zero
from tagtide.operators import crawls
from tagtide.operators.batches import union_batches
from tagtide.operators.snapshots import SNAPSHOT_KEYS, from_day
from tagtide.schemas import ANSWERS, QUESTIONS, TableSpec, conform_schema
from tagtide.sources.catalog import (
    append_snapshot,
    create_if_absent,
    resolve_folder_path,
    is_same_table,
    scan_table,
)
from tagtide.sources.inputs import read_spread, read_table
from tagtide.sources.load_log import Changes, LoadLog
from tagtide.sources.tables import Table

_ITEMS_TO_ROWS: dict[Feed, Callable[[DataFrame], DataFrame]] = {
    QUESTION_FEED: crawls.with_question_dates,
    EXCERPT_FEED: crawls.answers_only,
}


def ingest_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Store the questions of all complete crawls as daily snapshots, and return the table.

    Rows are overwritten per ingested tag and day, so reruns are idempotent. Fetches from failed
    crawls are written to ``question_pages_quarantine`` with a failure reason.
    """
    return _ingest(
        spark, data_dir, resolve_output_dir(spark, output_dir), QUESTION_FEED, since
    )


def ingest_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Store the answers of all complete excerpt crawls as daily snapshots, and return the table.

    Questions in the excerpt feed are filtered out. Rows are overwritten per ingested tag and day.
    Fetches from failed crawls are written to ``excerpt_pages_quarantine`` with a failure reason.
    """
    return _ingest(
        spark, data_dir, resolve_output_dir(spark, output_dir), EXCERPT_FEED, since
    )


def append_answer_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
    table: str | None = None,
) -> DataFrame:
    """Append newly ingested answers to a catalog table, and count its rows per tag and day.

    A missing or empty table is seeded from the answer history. Loads are append-only, so reloading
    a tag and day creates duplicates. The default table name is derived from the output folder.
    """
    folder = resolve_output_dir(spark, output_dir)
    table = (
        table or f"answer_history_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
    )

    def initialize_table() -> None:
        create_if_absent(
            spark,
            table,
            ANSWERS,
            f"{resolve_folder_path(spark, folder)}/{table.lower()}",
        )
        if spark.table(table).isEmpty():
            append_snapshot(read_table(spark, data_dir, ANSWERS), table)

    _, rows = run_concurrently(
        spark,
        initialize_table,
        partial(_read_accepted_rows, spark, data_dir, folder, EXCERPT_FEED, since),
    )
    append_snapshot(rows, table)
    return (
        scan_table(spark, table, ANSWERS)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("owner_user_id").alias("users"),
        )
    )


def replace_question_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Idempotently load repeated and late-arriving crawls into a copy of the question history.

    Returns the row count and total views for every stored tag and day, and whether the load
    'replaced', 'added' or 'kept' that snapshot relative to the input history.
    """
    folder = resolve_output_dir(spark, output_dir)
    source_keys = (
        read_table(spark, data_dir, QUESTIONS).select(*SNAPSHOT_KEYS).distinct()
    )
    known_keys = materialize(source_keys.withColumn("known", F.lit(True)))
    history, snapshots = load_history(spark, data_dir, folder, QUESTION_FEED, since)
    action = (
        F.when(~F.col("crawled"), "kept")
        .when(F.col("known"), "replaced")
        .otherwise("added")
    )
    return (
        history.groupBy(*SNAPSHOT_KEYS)
        .agg(F.count("*").alias("row_count"), sum_or_zero("view_count").alias("views"))
        .join(known_keys, SNAPSHOT_KEYS, "left")
        .join(snapshots, SNAPSHOT_KEYS, "left")
        .fillna(False, ["crawled"])
        .select(*SNAPSHOT_KEYS, action.alias("action"), "row_count", "views")
    )


def load_history(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    feed: Feed,
    since: date | None = None,
    *,
    stored_as: TableSpec | None = None,
    with_crawls: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Incrementally load a feed's history table; return it and its ``LoadLog.snapshots``.

    Only days whose input files have changed since the last load are read and rewritten, which also
    picks up late-arriving crawls. Rows are overwritten per tag and day from both crawls and the
    input history. Snapshots crawled in this or an earlier load take precedence over input history.
    """
    spec = stored_as or feed.history
    table = Table(spark, folder, spec)
    load_log = LoadLog(spark, folder, spec)
    is_in_place = spec == feed.history and is_same_table(spark, data_dir, folder, spec)
    table.prepare()

    def read_changed_crawls():
        changes = load_log.changes(data_dir, feed.pages) if with_crawls else Changes({})
        if not changes:
            return changes, table.read([])
        fetches = changes.select(read_spread(spark, data_dir, feed.pages))
        rows = _build_snapshot_rows(from_day(fetches, since), folder, feed)
        return changes, materialize(conform_schema(rows, spec.schema))

    def read_changed_history():
        changes = load_log.changes(data_dir, feed.history)
        source = (
            table.read() if is_in_place else read_table(spark, data_dir, feed.history)
        )
        rows = changes.select(source)
        unlogged_rows = table.read([] if load_log.exists() or is_in_place else None)
        return (
            changes,
            rows,
            materialize(
                _distinct_snapshot_keys(rows.unionByName(unlogged_rows), crawled=False)
            ),
        )

    (page_changes, crawled_rows), (history_changes, history_rows, history_keys) = (
        run_concurrently(spark, read_changed_crawls, read_changed_history)
    )
    if page_changes or history_changes:
        crawled_keys, rows = (
            _distinct_snapshot_keys(crawled_rows, crawled=True),
            crawled_rows,
        )
        should_copy_history = history_changes and not is_in_place
        if should_copy_history:
            all_crawled_keys = materialize(
                crawled_keys.unionByName(load_log.snapshots().filter("crawled"))
            )
            rows = rows.unionByName(
                history_rows.join(
                    broadcast_if_small(all_crawled_keys), SNAPSHOT_KEYS, "left_anti"
                )
            )
        # Skip rebalancing large inputs: even a few large files are scanned in parallel splits,
        # and their data grows to many times its on-disk size in a shuffle.
        rebalance = not should_copy_history or (
            has_low_parallelism(history_rows) and fits_one_task(history_rows)
        )
        table.replace_scope(rows, rows.select(*SNAPSHOT_KEYS).distinct(), rebalance)
        load_log.record(
            union_batches(crawled_keys, history_keys),
            page_changes.from_day(since),
            history_changes,
        )
    return table.read(), load_log.snapshots()


def extract_complete_crawl_items(
    fetches: DataFrame, responses: DataFrame, folder: str, feed: Feed
) -> DataFrame:
    """Quarantine the failed crawls in ``fetches``, and return the items from complete crawls.

    ``responses`` is the result of ``with_parsed_response`` on ``fetches`` and is materialized once.
    """
    spark = fetches.sparkSession
    materialized_responses = crawls.materialize_responses(responses)
    crawl_status = materialize(
        crawls.compute_crawl_status(crawls.summarize_pages(materialized_responses))
    )

    def quarantine_failed_crawls() -> None:
        failed_fetches = crawls.get_failed_crawl_fetches(fetches, crawl_status)
        # Overwrite every crawl in the batch so those now complete are removed from quarantine.
        Table(spark, folder, quarantine_of(feed)).replace_scope(
            failed_fetches, crawl_status.select(*CRAWL_KEYS)
        )

    items, _ = run_concurrently(
        spark,
        partial(crawls.walked_items, materialized_responses, crawl_status),
        quarantine_failed_crawls,
    )
    return items


def quarantine_of(feed: Feed) -> TableSpec:
    return TableSpec(
        f"{feed.pages.name}_quarantine",
        f"{feed.pages.ddl}, reason string",
        "snapshot_date",
    )


def _ingest(
    spark: SparkSession, data_dir: str, folder: str, feed: Feed, since: date | None
) -> DataFrame:
    table = Table(spark, folder, feed.history)
    table.replace(
        _read_accepted_rows(spark, data_dir, folder, feed, since), SNAPSHOT_KEYS
    )
    return table.read()


def _read_accepted_rows(
    spark: SparkSession, data_dir: str, folder: str, feed: Feed, since: date | None
) -> DataFrame:
    return _build_snapshot_rows(
        from_day(read_spread(spark, data_dir, feed.pages), since), folder, feed
    )


def _build_snapshot_rows(fetches: DataFrame, folder: str, feed: Feed) -> DataFrame:
    responses = crawls.with_parsed_response(fetches, feed.item_type)
    return _ITEMS_TO_ROWS[feed](
        extract_complete_crawl_items(fetches, responses, folder, feed)
    )


def _distinct_snapshot_keys(df: DataFrame, crawled: bool) -> DataFrame:
    return df.select(*SNAPSHOT_KEYS).distinct().withColumn("crawled", F.lit(crawled))
