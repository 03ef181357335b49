"""Corpus pipeline: quality filtering, deduplication, decontamination, mixing and token packing.

Each stage takes (spark, docs, sf_dir), where docs is the previous stage's output and sf_dir holds
the other input tables. All stages except the last return the five columns of the documents table
and drop any extra columns, regardless of name. Text is never truncated, a null id, language or
source is treated as a regular value, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import materialize, release_materialized, repartition_if_small
from tagtide.llm.decontamination import find_contamination
from tagtide.llm.jobs import pack_and_verify
from tagtide.llm.mixing import assign_cyclic_weights, mix_sources
from tagtide.llm.quality import filter_quality
from tagtide.llm.selection import (
    resample_by_usage,
    deduplicate_by_group,
    exclude_documents,
)
from tagtide.llm.simhash import find_near_duplicates
from tagtide.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tagtide.sources.inputs import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using thresholds certified on the input's labels.

    Null and empty texts are dropped. Duplicate rows get the same result, and a value equal to its
    threshold passes.
    """
    quality_df = filter_quality(
        repartition_if_small(docs, "doc_id"), read_table(spark, sf_dir, LABELS)
    )
    return exclude_documents(docs, quality_df.filter(~F.col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group, ordering null ids last.

    Ties are broken by content, so exact duplicates collapse to one row. Null and blank texts form
    a single group.
    """
    return deduplicate_by_group(
        docs,
        find_near_duplicates(
            repartition_if_small(docs, "doc_id"), shingle_words=3, radius=2
        ),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain at least 80% of a benchmark item's five-word shingles.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_table(spark, sf_dir, BENCHMARK)
    return exclude_documents(
        docs, find_contamination(repartition_if_small(docs, "doc_id"), benchmark)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the mixture weights, emitting each document zero to three times.

    Copies keep their full text and original id. Null and empty texts are dropped. Duplicate rows
    are counted individually, and their usage is split evenly among them.
    """
    return resample_by_usage(
        docs,
        mix_sources(
            repartition_if_small(docs, "doc_id"), assign_cyclic_weights(docs)
        ).usage(),
    )


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids in document id order and return each row's file position and checksum.

    A null or empty text is stored as just the end-of-document token. Files are written to
    ``output_dir``, or by default to a new directory under ``spark.checkpoint.dir``, whose path is
    logged.
    """
    return pack_and_verify(docs, output_dir)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table, materializing intermediate results to Parquet."""
    *selection_stages, (_, output_stage) = STAGES
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for _, stage in selection_stages:
        selected_docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = selected_docs
    packed_df = output_stage(spark, docs, sf_dir, output_dir)
    release_materialized(docs)
    return packed_df
