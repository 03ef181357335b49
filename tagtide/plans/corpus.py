"""Job that updates the text corpus from landed crawls."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import materialize, resolve_output_dir
from tagtide.feeds import QUESTION_FEED
from tagtide.functions.dates import MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS
from tagtide.functions.payloads import json_string
from tagtide.operators import crawls
from tagtide.plans.ingestion import extract_complete_crawl_items
from tagtide.schemas import QUESTION_TEXTS, STOP_WORDS, TableSpec
from tagtide.sources.catalog import is_same_table
from tagtide.sources.inputs import read_spread, read_table
from tagtide.sources.tables import Table, store

UNDATED_QUESTIONS = TableSpec(
    "question_texts_quarantine",
    "question_id bigint, fetch_id bigint, tag string, title string, body string, reason string",
)


def refresh_question_texts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert crawled questions into a copy of ``question_texts``.

    Uses the latest item for each question. A missing title or body falls back to the existing
    value, and existing questions keep their tag and creation time. New questions without a
    creation time go to ``question_texts_quarantine``; incomplete crawls are quarantined separately.
    ``extra_fields`` maps additional item fields to Spark types. Each becomes a column, and values
    that cannot be cast are treated as missing. The stop words are also copied to the output
    directory so the text jobs can run against it.

    Returns the new corpus, with each question's ``action``: 'added', 'updated' or 'kept'.
    """
    folder = resolve_output_dir(spark, output_dir)
    extra_types = dict(extra_fields or {})
    if is_same_table(spark, data_dir, folder, QUESTION_TEXTS):
        raise ValueError(
            "The refreshed corpus needs a folder other than that of its input."
        )
    ddl = ", ".join(
        [
            QUESTION_TEXTS.ddl,
            *(f"{name} {dtype}" for name, dtype in extra_types.items()),
        ]
    )
    existing = read_table(spark, data_dir, TableSpec(QUESTION_TEXTS.name, ddl))
    updates = materialize(_read_latest_items(spark, data_dir, folder, extra_types))

    undated = updates.filter(F.col("created_at").isNull()).join(
        existing, "question_id", "left_anti"
    )
    reason = F.lit("no creation date in the years 1 to 9999")
    store(undated.withColumn("reason", reason), folder, UNDATED_QUESTIONS)
    store(Table(spark, data_dir, STOP_WORDS).read(), folder, STOP_WORDS)
    merged = _upsert_question_texts(existing, updates, ["title", "body", *extra_types])
    return store(
        merged, folder, TableSpec(QUESTION_TEXTS.name, f"{ddl}, action string")
    )


def _read_latest_items(
    spark: SparkSession, data_dir: str, folder: str, extra_types: Mapping[str, str]
) -> DataFrame:
    """Return the latest item per question, ordered by snapshot date, fetch ID and item position."""

    def normalize_item(item: Column) -> Column:
        epoch_seconds = item["creation_date"]
        has_valid_date = epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
        return F.struct(
            item["question_id"].alias("question_id"),
            json_string(F.try_variant_get(item["tags"], "$[0]", "variant")).alias(
                "tag"
            ),
            F.when(has_valid_date, F.timestamp_seconds(epoch_seconds)).alias(
                "created_at"
            ),
            item["title"].alias("title"),
            json_string(item["body"]).alias("body"),
            *(F.to_json(item[name]).alias(name) for name in extra_types),
        )

    # The API does not guarantee these fields' types, so read them as variants to accept any value.
    variant_ddl = ", ".join(
        f"{name}: variant" for name in dict.fromkeys(["body", "tags", *extra_types])
    )
    item_type = f"struct<question_id: bigint, title: string, creation_date: bigint, {variant_ddl}>"
    fetches = read_spread(spark, data_dir, QUESTION_FEED.pages)
    responses = crawls.with_parsed_response(fetches, item_type)
    items = extract_complete_crawl_items(
        fetches,
        responses.withColumn("items", F.transform("items", normalize_item)),
        folder,
        QUESTION_FEED,
    )
    content = F.struct(
        "fetch_id",
        F.coalesce("tag", "queried_tag").alias("tag"),
        "created_at",
        "title",
        "body",
        *(
            F.try_variant_get(F.parse_json(name), "$", extra_types[name]).alias(name)
            for name in extra_types
        ),
    )
    return (
        items.filter(F.col("question_id").isNotNull())
        .groupBy("question_id")
        .agg(
            F.max_by(content, F.struct("snapshot_date", "fetch_id", "item_no")).alias(
                "latest"
            )
        )
        .select("question_id", "latest.*")
    )


def _upsert_question_texts(
    existing: DataFrame, updates: DataFrame, update_cols: list[str]
) -> DataFrame:
    def nest_columns(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "question_id", F.struct("tag", "created_at", *update_cols).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    merged_cols = {name: F.coalesce(new[name], old[name]) for name in update_cols}
    is_unchanged = F.struct(*merged_cols.values()) == F.struct(
        *(old[name] for name in update_cols)
    )
    action = (
        F.when(old.isNull(), "added").when(is_unchanged, "kept").otherwise("updated")
    )
    return (
        nest_columns(existing, "old")
        .join(nest_columns(updates, "new"), "question_id", "full")
        .filter(old.isNotNull() | new["created_at"].isNotNull())
        .withColumns(
            {name: F.coalesce(old, new)[name] for name in ("tag", "created_at")}
        )
        .withColumns(merged_cols)
        .withColumn("action", action)
    )
