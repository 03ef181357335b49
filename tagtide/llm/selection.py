"""Apply filtering, deduplication and resampling results to a documents table.

Each function returns the five columns of the documents table and drops any others. Results are
joined on id and text hash, so null and duplicate ids are safe. Results are materialized first, and
if they are small enough to broadcast, the texts are not shuffled. Otherwise, dropping rows shuffles
only the texts that pass a Bloom filter built from the results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.llm.subsets import listed_rows, unlisted_rows
from tagtide.llm.tables import (
    DOCUMENTS,
    DOCUMENT_KEYS,
    select_with_document_keys,
    null_safe_lookup_join,
)
from tagtide.operators.joins import salted_join


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``exclusions`` on the document keys."""
    excluded_keys = materialize(exclusions.select(*DOCUMENT_KEYS))
    return _select_document_columns(
        unlisted_rows(_with_document_keys(documents), excluded_keys, *DOCUMENT_KEYS)
    )


def deduplicate_by_group(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the first row per ``family`` in ``groups``, ordered by id (nulls last), then content."""
    sort_key = F.struct(F.isnull("doc_id"), *DOCUMENT_KEYS)
    members = materialize(
        groups.groupBy("family", *DOCUMENT_KEYS).agg(F.count("*").alias("rows"))
    )
    group_stats = members.groupBy("family").agg(
        F.min(sort_key).alias("best"), F.sum("rows").alias("size")
    )
    duplicate_keys = materialize(
        salted_join(
            members, materialize(group_stats.filter(F.col("size") > 1)), "family"
        )
        .filter((sort_key != F.col("best")) | (F.col("rows") > 1))
        .select(*DOCUMENT_KEYS, (sort_key == F.col("best")).alias("stays"))
    )
    keyed_docs = _with_document_keys(documents)
    unique_docs = _select_document_columns(
        unlisted_rows(keyed_docs, duplicate_keys, *DOCUMENT_KEYS)
    )
    tied_keys = duplicate_keys.filter("stays")
    if tied_keys.isEmpty():
        return unique_docs
    tied_docs = listed_rows(keyed_docs, materialize(tied_keys), *DOCUMENT_KEYS)
    deduplicated = tied_docs.groupBy(*DOCUMENT_KEYS).agg(
        F.min(F.struct(*unique_docs.columns)).alias("first")
    )
    return unique_docs.unionByName(deduplicated.select("first.*"))


def resample_by_usage(documents: DataFrame, usage: DataFrame) -> DataFrame:
    """Repeat each document as many times as the mix samples it, keeping its original id.

    Texts are not truncated: a document cut off by its source's token target is included if at least
    half of it was sampled. Usage is split evenly across duplicate rows.
    """
    n_copies = F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int")
    copy_counts = usage.groupBy(*DOCUMENT_KEYS, "source").agg(n_copies.alias("times"))
    sampled_keys = materialize(copy_counts.filter(F.col("times") > 0))
    sampled = null_safe_lookup_join(
        _with_document_keys(documents), sampled_keys, *DOCUMENT_KEYS, "source"
    )
    return _select_document_columns(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
    )


def _with_document_keys(documents: DataFrame) -> DataFrame:
    return select_with_document_keys(documents, *DOCUMENTS.schema.names[1:])


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select(*DOCUMENTS.schema.names)
