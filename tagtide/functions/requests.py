"""Expressions for building API request paths. Host and credentials are never stored in a column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request templates for a page of search results and for a user's top three tags.
PAGE_REQUEST_TEMPLATE = "%s?page=%s&pagesize=100&order=desc&sort=activity&tagged=%s"
TOP_TAGS_REQUEST_TEMPLATE = "/users/%s/top-answer-tags?pagesize=3"


def build_page_request(endpoint: str, tag: Column, page_no: Column) -> Column:
    return F.format_string(
        PAGE_REQUEST_TEMPLATE, F.lit(endpoint), page_no, F.url_encode(tag)
    )


def build_top_tags_request(user_id: Column) -> Column:
    return F.format_string(TOP_TAGS_REQUEST_TEMPLATE, user_id)
