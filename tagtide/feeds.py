"""API feed definitions: endpoints, item schemas and target tables."""

from dataclasses import dataclass

from tagtide import schemas
from tagtide.schemas import TableSpec


@dataclass(frozen=True)
class Feed:
    """A paginated search endpoint with its raw page table and derived history table."""

    name: str
    endpoint: str
    item_type: str
    pages: TableSpec
    history: TableSpec


QUESTION_FEED = Feed(
    name="questions",
    endpoint="/search",
    item_type=(
        "struct<question_id: bigint, title: string, view_count: bigint, creation_date: bigint, "
        "last_edit_date: bigint, last_activity_date: bigint>"
    ),
    pages=schemas.QUESTION_PAGES,
    history=schemas.QUESTIONS,
)
EXCERPT_FEED = Feed(
    name="excerpts",
    endpoint="/search/excerpts",
    item_type=(
        "struct<item_type: string, post_id: bigint, question_id: bigint, creation_date: bigint, "
        "owner: struct<user_id: bigint, display_name: string>>"
    ),
    pages=schemas.EXCERPT_PAGES,
    history=schemas.ANSWERS,
)
SEARCH_FEEDS = (QUESTION_FEED, EXCERPT_FEED)

TOP_TAG_ITEM_TYPE = "struct<tag_name: string, answer_score: bigint>"

# Key columns of a crawl, which is one pass over a tag's results for a snapshot date.
CRAWL_KEYS = ["crawl_id", "queried_tag", "snapshot_date"]
