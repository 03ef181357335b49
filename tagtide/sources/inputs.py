"""Input table readers. Each table is a file or folder at ``<folder>/<name>.parquet``."""

import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import repartition_if_small
from tagtide.schemas import TableSpec
from tagtide.sources.catalog import (
    get_catalog_table_name,
    scan_table,
    resolve_table_path,
)
from tagtide.sources.files import Location


def read_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    if table_name := get_catalog_table_name(folder, spec):
        return scan_table(spark, table_name, spec)
    schema = spec.schema
    return spark.read.schema(schema).parquet(spec.path(folder)).select(*schema.names)


def latest_stored_day(spark: SparkSession, folder: str, spec: TableSpec) -> date | None:
    """Return a table's latest day. If it is partitioned by day, only that day's data is read."""
    df = read_table(spark, folder, spec)
    day_col = spec.partition_by
    partition_names = Location(spark, resolve_table_path(spark, folder, spec)).find(
        f"{day_col}=[0-9]*"
    )
    for name in sorted(partition_names, reverse=True):
        day = date.fromisoformat(name.partition("=")[2])
        if not df.filter(F.col(day_col) == day).isEmpty():
            return day
    return df.agg(F.max(day_col)).first()[0]


def fingerprint_files_by_day(
    spark: SparkSession, folder: str, spec: TableSpec
) -> dict[date | None, int]:
    """Hash each day's file paths, sizes and modification times without opening the files.

    A table that is not partitioned by day has one fingerprint, keyed by None. A table without
    files, such as a view, gets a new random fingerprint on every call.
    """
    path = resolve_table_path(spark, folder, spec)
    if not Location(spark, path).exists():
        return {None: secrets.randbits(63)}
    files_df = spark.read.format("binaryFile").load(path)
    day = (
        F.col(spec.partition_by)
        if spec.partition_by in files_df.columns
        else F.lit(None)
    )
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return dict(files_df.groupBy(day.cast("date")).agg(F.bit_xor(file_hash)).collect())


def read_spread(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read a table whose rows are expensive to parse, with enough partitions to use every core.

    A table with too little data for one row group per core is repartitioned by its first column,
    an id. Larger tables keep their scan partitioning.
    """
    df = read_table(spark, folder, spec)
    return repartition_if_small(df, df.columns[0])
