"""Jobs that process manually maintained CSV exports of titles."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import materialize, resolve_output_dir
from tagtide.schemas import TITLE_EXPORTS, TableSpec
from tagtide.sources.catalog import resolve_folder_path
from tagtide.sources.exports import land_exports, parse_exports, read_landed_exports
from tagtide.sources.inputs import read_spread
from tagtide.sources.tables import store

INVALID_RECORDS = TableSpec(
    "title_exports_quarantine", "export_id bigint, record string, problem string"
)
DISTINCT_TITLES = TableSpec(
    "distinct_titles", "title string, doc_id bigint, copies bigint, files bigint"
)


def read_title_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exports as CSV files and read back the valid records, including multiline titles.

    Records without exactly two fields or without a numeric ID go to ``title_exports_quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir)
    landing_dir = (
        f"{resolve_folder_path(spark, folder)}/title_export_files/{uuid.uuid4().hex}"
    )
    land_exports(read_spread(spark, data_dir, TITLE_EXPORTS), landing_dir)
    return _quarantine_invalid_records(read_landed_exports(spark, landing_dir), folder)


def distinct_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate exported titles and store each with its minimum ID, record count and file count.

    Invalid records go to ``title_exports_quarantine``.
    """
    folder = resolve_output_dir(spark, output_dir)
    valid_records = _quarantine_invalid_records(
        parse_exports(read_spread(spark, data_dir, TITLE_EXPORTS)), folder
    )
    titles = (
        valid_records.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.count_distinct("export_id").alias("files"),
        )
    )
    return store(titles, folder, DISTINCT_TITLES)


def _quarantine_invalid_records(records: DataFrame, folder: str) -> DataFrame:
    # Materialize to prevent column pruning: Spark checks the field count only if it reads them all.
    records = materialize(records)
    store(records.filter(F.col("problem").isNotNull()), folder, INVALID_RECORDS)
    return records.filter(F.col("problem").isNull()).select(
        "export_id", "doc_id", "title"
    )
