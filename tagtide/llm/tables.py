"""Corpus table specs, document keys and join helpers."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small
from tagtide.schemas import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = TableSpec("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = TableSpec("benchmark", "item_id bigint, text string")
PAGES = TableSpec("pages", "page_id bigint, url string, html string")
CONVERSATIONS = TableSpec(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)

# Results identify a document by its id and a hash of its text, which distinguishes documents even
# when ids are null or duplicated.
DOCUMENT_KEYS = ("doc_id", "text_hash")


def select_with_document_keys(
    documents: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the document keys, followed by the given columns."""
    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), *columns)


def null_safe_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Null-safe join to a materialized lookup table, broadcasting it if it is small enough."""
    right_df = broadcast_if_small(lookup_df).withColumnsRenamed(
        {key: f"other_{key}" for key in keys}
    )
    right_keys = {key: right_df[f"other_{key}"] for key in keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(right_key) for key, right_key in right_keys.items()),
    )
    return df.join(right_df, condition, how).drop(*right_keys.values())
