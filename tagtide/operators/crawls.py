"""Convert raw fetched pages into snapshot rows.

A crawl is traversed from page 1. Each page uses its valid fetch with the highest ``fetch_id``, and
pagination ends at the first page where ``has_more`` is not true. If that page has no valid fetch,
the crawl is incomplete and yields no rows, because a partial snapshot would corrupt the deltas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tagtide.execution import hint_lookup_join, broadcast_if_small, materialize
from tagtide.feeds import CRAWL_KEYS, Feed
from tagtide.functions.dates import epoch_to_date
from tagtide.functions.numbers import sum_or_zero
from tagtide.functions.payloads import parse_response
from tagtide.functions.requests import build_page_request

COMPLETE = "complete"
FAILED = "failed"
UNFINISHED = "unfinished"

QUESTION_DATE_COLUMNS = ("creation_date", "last_edit_date", "last_activity_date")


def with_parsed_response(fetches: DataFrame, item_type: str) -> DataFrame:
    """Parse each payload into ``items``, ``has_more`` and ``item_count``; all null if invalid."""
    # A generator keeps the optimizer from duplicating the parse in every downstream filter.
    parsed = fetches.select(
        "*", F.inline(F.array(parse_response(F.col("payload"), item_type)))
    )
    return parsed.withColumn("item_count", F.array_size("items"))


def get_valid_fetches(fetches: DataFrame, item_type: str) -> DataFrame:
    return (
        with_parsed_response(fetches, item_type)
        .filter(F.col("items").isNotNull())
        .drop("payload")
    )


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return each page's fetch counts and its latest valid ``item_count`` and ``has_more``.

    ``responses`` comes from ``with_parsed_response``. Items are dropped to keep the shuffle small.
    """
    metadata = responses.select(
        *CRAWL_KEYS, "page_no", "fetch_id", "item_count", "has_more"
    ).distinct()
    is_valid = F.col("item_count").isNotNull()
    valid_fetch_id = F.when(is_valid, F.col("fetch_id"))
    return metadata.groupBy(*CRAWL_KEYS, "page_no").agg(
        F.max_by("item_count", valid_fetch_id).alias("item_count"),
        F.max_by("has_more", valid_fetch_id).alias("has_more"),
        F.count("*").alias("fetches"),
        F.count_if(~is_valid).alias("bad_fetches"),
    )


def compute_crawl_status(pages: DataFrame) -> DataFrame:
    """Compute each crawl's ``end_page`` and ``status`` from the output of ``summarize_pages``.

    Pagination ends at the lowest page where ``has_more`` is not true. A missing page qualifies only
    if it is page 1 or follows a fetched page. Adding those candidates reduces the traversal to a
    minimum, which takes two aggregations regardless of crawl length.
    """
    page = F.col("page_no").cast("long")
    page_status = (
        F.when(F.col("has_more"), "more")
        .when(F.col("item_count").isNotNull(), COMPLETE)
        .otherwise(FAILED)
    )
    candidates = pages.withColumn(
        "end_page", F.explode(F.array(F.lit(1), page, page + 1))
    )
    candidate_status = F.max(F.when(F.col("end_page") == page, page_status))
    return (
        candidates.filter(F.col("end_page") >= 1)
        .groupBy(*CRAWL_KEYS, "end_page")
        .agg(F.coalesce(candidate_status, F.lit(UNFINISHED)).alias("status"))
        .filter(F.col("status") != "more")
        .groupBy(*CRAWL_KEYS)
        .agg(
            F.min("end_page").alias("end_page"),
            F.min_by("status", "end_page").alias("status"),
        )
    )


def audit_crawls(pages: DataFrame) -> DataFrame:
    """Report each crawl's status and its page, item and fetch counts from ``summarize_pages``."""
    pages = materialize(pages)
    items_read = F.when(
        F.col("page_no").between(1, F.col("end_page")), F.col("item_count")
    )
    return (
        pages.join(
            broadcast_if_small(materialize(compute_crawl_status(pages))), CRAWL_KEYS
        )
        .groupBy(*CRAWL_KEYS, "status")
        .agg(
            F.count(items_read).alias("pages_read"),
            sum_or_zero(items_read).alias("items_read"),
            F.sum("fetches").alias("fetches"),
            F.sum("bad_fetches").alias("bad_fetches"),
        )
    )


def build_resume_requests(walks: DataFrame, feed: Feed) -> DataFrame:
    """Return the page number and request path needed to resume each incomplete crawl."""
    return walks.filter(F.col("status") != COMPLETE).select(
        *CRAWL_KEYS,
        F.col("end_page").cast("int").alias("page_no"),
        build_page_request(
            feed.endpoint, F.col("queried_tag"), F.col("end_page")
        ).alias("request_path"),
    )


def get_complete_crawl_fetches(fetches: DataFrame, walks: DataFrame) -> DataFrame:
    """Return the fetches for pages 1 through ``end_page`` of each complete crawl."""
    complete = walks.filter(F.col("status") == COMPLETE).drop("status")
    in_page_range = F.col("page_no").between(1, F.col("end_page"))
    return (
        fetches.join(broadcast_if_small(complete), CRAWL_KEYS)
        .filter(in_page_range)
        .drop("end_page")
    )


def get_failed_crawl_fetches(fetches: DataFrame, walks: DataFrame) -> DataFrame:
    """Return the deduplicated fetches of incomplete crawls, with the failure ``reason``.

    Duplicates are identified by payload hash, so no task has to hold the payloads in memory.
    """
    problem = F.when(F.col("status") == FAILED, "has no good fetch").otherwise(
        "was never fetched"
    )
    reasons = walks.filter(F.col("status") != COMPLETE).select(
        *CRAWL_KEYS, F.format_string("page %s %s", "end_page", problem).alias("reason")
    )
    incomplete = fetches.join(hint_lookup_join(reasons), CRAWL_KEYS)
    indexed = _with_row_ids(incomplete)
    duplicate_groups = indexed.groupBy(
        *incomplete.drop("payload").columns, F.sha2("payload", 256)
    )
    return _filter_by_row_ids(
        indexed, duplicate_groups.agg(F.min("copy").alias("copy"))
    )


def materialize_responses(responses: DataFrame) -> DataFrame:
    """Materialize the output of ``with_parsed_response`` to avoid parsing payloads again.

    ``copy`` is a unique row ID that distinguishes duplicates of the same fetch.
    """
    return _with_row_ids(responses.drop("payload", "fetched_at"))


def walked_items(stored: DataFrame, walks: DataFrame) -> DataFrame:
    """Return one flattened row per item read by the complete crawls in ``materialize_responses``.

    Each page's latest valid fetch is selected by row ID, so the items are never sorted.
    """
    latest_fetches = (
        get_complete_crawl_fetches(
            stored.filter(F.col("item_count").isNotNull()), walks
        )
        .groupBy(*CRAWL_KEYS, "page_no")
        .agg(F.max_by("copy", "fetch_id").alias("copy"))
    )
    return flatten_items(_filter_by_row_ids(stored, latest_fetches))


def flatten_items(responses: DataFrame) -> DataFrame:
    """Explode items with a 1-based ``item_no``. ``owner.user_id`` flattens to ``owner_user_id``."""
    other_columns = [name for name in responses.columns if name != "items"]
    items = responses.select(
        *other_columns, F.posexplode("items").alias("place", "item")
    )
    leaf_columns = _flatten_struct(
        F.col("item"), items.schema["item"].dataType, prefix=""
    )
    return items.select(
        *other_columns, (F.col("place") + 1).alias("item_no"), *leaf_columns
    )


def with_question_dates(items: DataFrame) -> DataFrame:
    return items.withColumns(
        {name: epoch_to_date(F.col(name)) for name in QUESTION_DATE_COLUMNS}
    )


def answers_only(items: DataFrame) -> DataFrame:
    return items.filter(F.col("item_type") == "answer")


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique row ID as ``copy`` and materialize the result so the IDs stay stable."""
    return materialize(df.withColumn("copy", F.monotonically_increasing_id()))


def _filter_by_row_ids(stored: DataFrame, selected: DataFrame) -> DataFrame:
    row_ids = materialize(selected.select("copy"))
    return stored.join(hint_lookup_join(row_ids), "copy", "left_semi").drop("copy")


def _flatten_struct(parent: Column, schema: StructType, prefix: str):
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _flatten_struct(
                parent[field.name], field.dataType, f"{prefix}{field.name}_"
            )
        else:
            yield parent[field.name].alias(prefix + field.name)
