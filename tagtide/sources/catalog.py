"""Helpers for tables registered in the Spark session catalog.

Any job that accepts a directory of tables also accepts ``catalog:<database>`` to use a database.
"""

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tagtide.schemas import TableSpec, conform_schema
from tagtide.sources.files import Location

CATALOG_PREFIX = "catalog:"


def get_catalog_table_name(folder: str, spec: TableSpec) -> str | None:
    """Return the qualified table name if ``folder`` refers to a database, otherwise ``None``."""
    database = _parse_database_name(folder)
    return database and f"{database}.{spec.name}"


def resolve_folder_path(spark: SparkSession, folder: str) -> str:
    """Return the storage path of a directory or catalog database."""
    database = _parse_database_name(folder)
    return (
        unquote(spark.catalog.getDatabase(database).locationUri)
        if database
        else str(folder)
    )


def resolve_table_path(spark: SparkSession, folder: str, spec: TableSpec) -> str:
    """Return a table's storage path, or its target path if it has not been written yet."""
    table_name = get_catalog_table_name(folder, spec)
    if table_name and spark.catalog.tableExists(table_name):
        metadata = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": table_name}
        ).collect()
        if path := {row.col_name: row.data_type for row in metadata}.get("Location"):
            return path
    return spec.path(resolve_folder_path(spark, folder))


def is_same_table(
    spark: SparkSession, folder_a: str, folder_b: str, spec: TableSpec
) -> bool:
    paths = {
        Location(spark, resolve_table_path(spark, folder, spec)).qualified()
        for folder in (folder_a, folder_b)
    }
    return len(paths) == 1


def ensure_database(spark: SparkSession, database: str, path: str) -> str:
    """Create a database at ``path`` if it does not exist, and return its ``catalog:`` reference."""
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        args={"name": database, "path": Location(spark, path).qualified()},
    )
    return CATALOG_PREFIX + database


def register_table(
    spark: SparkSession, table_name: str, spec: TableSpec, path: str
) -> None:
    """Register or refresh a catalog table after its files have been written."""
    if not spark.catalog.tableExists(table_name):
        create_if_absent(spark, table_name, spec, path)
    elif spec.partition_by:
        spark.sql(
            "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", args={"name": table_name}
        )
    spark.catalog.refreshTable(table_name)


def scan_table(
    spark: SparkSession,
    table_name: str,
    spec: TableSpec,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a catalog table by case-insensitive name and conform it to the schema in ``spec``.

    ``column_mapping`` maps source names to schema names. Dots in unmapped names become underscores.
    """
    df, column_mapping = spark.table(table_name), column_mapping or {}
    column_names = (
        column_mapping.get(column, column.replace(".", "_")) for column in df.columns
    )
    return conform_schema(df.toDF(*column_names), spec.schema)


def create_if_absent(
    spark: SparkSession, table_name: str, spec: TableSpec, path: str
) -> None:
    """Create an external table over any files at ``path``, unless the table already exists.

    Without a metastore, table definitions are lost between sessions; this re-registers their data.
    """
    if spark.catalog.tableExists(table_name):
        return
    location = Location(spark, path)
    location.make_folder()
    partition_clause = (
        f"PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({spec.ddl}) USING parquet {partition_clause} LOCATION :folder",
        args={"name": table_name, "folder": location.qualified()},
    )
    if spec.partition_by:
        spark.catalog.recoverPartitions(table_name)


def append_snapshot(df: DataFrame, table_name: str) -> None:
    """Append ``df`` to a catalog table, leaving existing rows unchanged.

    Spark inserts by position, so the batch is first conformed to the table's columns by name.
    """
    conform_schema(df, df.sparkSession.table(table_name).schema).write.insertInto(
        table_name
    )


def _parse_database_name(folder: str) -> str | None:
    folder_str = str(folder)
    return (
        folder_str.removeprefix(CATALOG_PREFIX)
        if folder_str.startswith(CATALOG_PREFIX)
        else None
    )
