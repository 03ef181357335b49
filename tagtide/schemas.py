"""Schemas for all input tables. Each job declares its own output tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and partitioning of a Parquet table.

    ``partition_by`` is a low-cardinality column, usually a date. ``shard_by`` is a key used to
    hash-shard the table, or each partition, so that updates by that key rewrite less data.
    """

    name: str
    ddl: str
    partition_by: str | None = None
    shard_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def path(self, folder: str) -> str:
        return f"{str(folder).rstrip('/')}/{self.name}.parquet"


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema`` by name, fill missing columns with nulls and drop extra ones."""
    column_lookup = {name.lower(): name for name in df.columns}

    def column_or_null(name: str):
        return (
            F.col(f"`{column_lookup[name.lower()]}`")
            if name.lower() in column_lookup
            else F.lit(None)
        )

    return df.select(
        *(column_or_null(f.name).cast(f.dataType).alias(f.name) for f in schema)
    )


PAGE_FETCH_DDL = (
    "fetch_id bigint, crawl_id bigint, queried_tag string, snapshot_date date, page_no int, "
    "fetched_at timestamp, payload string"
)

QUESTIONS = TableSpec(
    "questions",
    "question_id bigint, title string, view_count bigint, creation_date date, "
    "last_edit_date date, last_activity_date date, queried_tag string, snapshot_date date",
    partition_by="snapshot_date",
)
ANSWERS = TableSpec(
    "answers",
    "post_id bigint, question_id bigint, item_type string, creation_date bigint, "
    "owner_user_id bigint, owner_display_name string, queried_tag string, snapshot_date date",
    partition_by="snapshot_date",
)
QUESTION_PAGES = TableSpec(
    "question_pages", PAGE_FETCH_DDL, partition_by="snapshot_date"
)
EXCERPT_PAGES = TableSpec("excerpt_pages", PAGE_FETCH_DDL, partition_by="snapshot_date")
TOP_TAG_RESPONSES = TableSpec(
    "top_tag_responses",
    "fetch_id bigint, user_id bigint, fetched_at timestamp, payload string",
)
TOP_TAG_REPLIES = TableSpec(
    "top_tag_replies", "reply_id bigint, user_id bigint, payload string"
)
USER_TAG_SCORES = TableSpec(
    "user_tag_scores", "user_id bigint, tag_name string, answer_score bigint"
)
QUESTION_TEXTS = TableSpec(
    "question_texts",
    "question_id bigint, tag string, created_at timestamp, title string, body string",
)
TITLE_EXPORTS = TableSpec("title_exports", "export_id bigint, csv_text string")
EMBEDDINGS = TableSpec(
    "embeddings", "vec_id bigint, embedding array<double>, label int"
)
WATCHLIST = TableSpec("watchlist", "tag string")
STAFF_ROSTER = TableSpec("staff_roster", "display_name string")
STOP_WORDS = TableSpec("stop_words", "word string")
