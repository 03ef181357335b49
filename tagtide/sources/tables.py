"""Idempotent Parquet table writes that are safe to rerun after an interruption."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import OPEN_FILE_BYTES, enable_concurrent_writers, materialize
from tagtide.schemas import TableSpec, conform_schema
from tagtide.sources.catalog import (
    register_table,
    get_catalog_table_name,
    resolve_table_path,
)
from tagtide.sources.files import Location, SupersededFolderCleaner

# Shard count for new sharded tables. Existing tables keep their current count.
SHARDS_SETTING = "spark.tagtide.table.shards"
DEFAULT_SHARDS = 8

_SHARD_PREFIX = "shard_of_"
_PENDING = "_pending"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


class Table:
    """A single-writer table stored as a plain partitioned Parquet folder.

    Updates rewrite only the affected partitions. New data is written once to the ``_pending``
    staging folder, which readers ignore, and then renamed into place. An interrupted publish is
    completed by the next update. See ``SupersededFolderCleaner`` for how replaced data is handled.

    A partition is identified by its value, or by a (day, shard) pair if days are sharded.
    """

    def __init__(self, spark: SparkSession, folder: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._schema = spec.schema
        self._name = None if spec.shard_by else get_catalog_table_name(folder, spec)
        self._location = Location(spark, resolve_table_path(spark, folder, spec))
        self._retirement = SupersededFolderCleaner(self._location)
        self._levels = [spec.partition_by] if spec.partition_by else []
        self.shards = self._shard_count() if spec.shard_by else 1
        if spec.shard_by:
            self._levels.append(f"{_SHARD_PREFIX}{self.shards}")

    def exists(self) -> bool:
        return self._location.exists()

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table reads as empty."""
        if partitions is None:
            return self._scan(self._location) if self.exists() else self._no_rows()
        folders = [self._location / name for name in self._stored_among(partitions)]
        return (
            self._scan(*folders, basePath=str(self._location))
            if folders
            else self._no_rows()
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Collect the distinct partition values of ``rows``. Days and shards have low cardinality."""
        partition_rows = (
            self._with_shard(rows).select(*self._levels).distinct().collect()
        )
        return [tuple(row) if len(row) > 1 else row[0] for row in partition_rows]

    def append(self, rows: DataFrame) -> None:
        """Append rows without a shuffle, so that each task's output is committed together."""
        self.prepare()
        self._write(rows, self._location, "append", rebalance=False)
        self._announce()

    def overwrite(self, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite the whole table with ``rows``, which must not be derived from this table.

        ``rebalance`` is unnecessary for rows read directly from an identically partitioned table.
        """
        self.prepare()
        self._write(rows, self._location, "overwrite", rebalance)
        self._announce()

    def overwrite_partitions(
        self, rows: DataFrame, partitions: Iterable, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in ``rows``, and clear any others in ``partitions``."""
        self.prepare()
        staging_dir = self._location / _PENDING / uuid.uuid4().hex
        self._write(rows, staging_dir, "error", rebalance)
        for name in self._stored_among(partitions):
            (staging_dir / name).make_folder()
        (staging_dir / _READY).touch()
        self._retirement.claim(self._publish(staging_dir))
        staging_dir.remove()

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Rewrite the partitions affected by ``changes_df`` as ``merge_fn(existing_df, changes_df)``."""
        self.prepare()
        affected_partitions = []
        if self._has_partitions():
            changes_df = materialize(changes_df)
            affected_partitions = self.partitions_of(changes_df)
            if not affected_partitions:
                return
        self.overwrite_partitions(
            merge_fn(self.read(affected_partitions), changes_df),
            affected_partitions,
            rebalance,
        )

    def replace(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Upsert ``rows``, replacing all existing rows that match on ``key_cols``."""
        self.merge(
            conform_schema(rows, self._schema),
            lambda existing_df, new_df: replace_rows(
                existing_df, new_df, new_df.select(*key_cols)
            ),
        )

    def replace_scope(
        self, rows: DataFrame, scope_df: DataFrame, rebalance: bool = True
    ) -> None:
        """Replace all existing rows that match a row of ``scope_df`` with ``rows``."""
        new_df = conform_schema(rows, self._schema)
        self.merge(
            scope_df,
            lambda existing_df, keys_df: replace_rows(existing_df, new_df, keys_df),
            rebalance,
        )

    def prepare(self) -> None:
        """Validate the table's partition layout and complete any interrupted publish."""
        if self._location.is_file() or (
            self._levels and self._location.find("*.parquet")
        ):
            raise ValueError(
                f"{self._location} is not a folder partitioned by {self._levels}. "
                "Choose an output folder other than the one that holds it."
            )
        for marker in self._location.find(f"{_PENDING}/*/{_READY}"):
            self._publish(self._location / marker.removesuffix(f"/{_READY}"))

    def _scan(self, *folders: Location, **options: str) -> DataFrame:
        reader = self.spark.read.schema(self._schema).options(**options)
        return reader.parquet(*map(str, folders)).select(*self._schema.names)

    def _no_rows(self) -> DataFrame:
        return conform_schema(self.spark.range(0).select(), self._schema).limit(0)

    def _with_shard(self, rows: DataFrame) -> DataFrame:
        if not self.spec.shard_by:
            return rows
        shard = F.pmod(F.xxhash64(*self.spec.shard_by), self.shards)
        return rows.withColumn(self._levels[-1], shard)

    def _write(
        self, rows: DataFrame, folder: Location, mode: str, rebalance: bool
    ) -> None:
        """Write Parquet, optionally rebalancing to limit small files and split large partitions.

        Either way, tasks are sized by compressed bytes and hold too much data to sort, so
        partitioned writes use concurrent writers.
        """
        rows = self._with_shard(conform_schema(rows, self._schema))
        options = {"partitionOverwriteMode": "static"}
        if rebalance and self._levels:
            rows = rows.hint("rebalance", *self._levels)
        if self._levels:
            options["parquet.block.size"] = str(OPEN_FILE_BYTES)
            enable_concurrent_writers(rows.sparkSession)
        rows.write.partitionBy(*self._levels).options(**options).parquet(
            str(folder), mode
        )

    def _announce(self) -> None:
        if self._name:
            register_table(self.spark, self._name, self.spec, str(self._location))

    def _shard_count(self) -> int:
        """Read the shard count from existing folder names, falling back to the session config."""
        parents = self._location.find(f"{self._levels[0]}=*") if self._levels else ["."]
        for parent in parents:
            for name in (self._location / parent).find(f"{_SHARD_PREFIX}*"):
                return int(name.removeprefix(_SHARD_PREFIX).partition("=")[0])
        return int(self.spark.conf.get(SHARDS_SETTING, str(DEFAULT_SHARDS)))

    def _has_partitions(self) -> bool:
        return bool(self._location.find(f"{self._levels[0]}=*"))

    def _stored_among(self, partitions: Iterable) -> list[str]:
        values = (
            value if isinstance(value, tuple) else (value,) for value in partitions
        )
        names = ("/".join(map("{}={}".format, self._levels, value)) for value in values)
        return [name for name in names if (self._location / name).exists()]

    def _publish(self, staging_dir: Location) -> list[str]:
        """Move the remaining staged partitions into place and return the names of non-empty ones."""
        published_partitions = []
        for name in staging_dir.find(
            "/".join(f"{partition_col}=*" for partition_col in self._levels)
        ):
            self._retirement.retire(name)
            if (staging_dir / name).find("*.parquet"):
                (staging_dir / name).rename(self._location / name)
                published_partitions.append(name)
        self._announce()
        (staging_dir / _READY).rename(staging_dir / _PUBLISHED)
        return published_partitions


def replace_rows(
    existing_df: DataFrame, new_df: DataFrame, scope_df: DataFrame
) -> DataFrame:
    """Drop existing rows that match ``scope_df`` on all its columns, then union with ``new_df``."""
    return existing_df.join(
        scope_df.distinct(), scope_df.columns, "left_anti"
    ).unionByName(new_df)


def store(rows: DataFrame, folder: str, spec: TableSpec) -> DataFrame:
    """Overwrite a table with ``rows`` and return a DataFrame that reads it back."""
    table = Table(rows.sparkSession, folder, spec)
    table.overwrite(rows)
    return table.read()


def store_partition(
    rows: DataFrame, folder: str, spec: TableSpec, partition_value
) -> DataFrame:
    """Overwrite one partition with ``rows`` and read it back, leaving other partitions unchanged."""
    table = Table(rows.sparkSession, folder, spec)
    table.overwrite_partitions(rows, [partition_value])
    return table.read([partition_value])
