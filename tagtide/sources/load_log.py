"""Track what has been loaded into a history table, so that later loads are incremental."""

from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.schemas import TableSpec
from tagtide.sources.inputs import fingerprint_files_by_day
from tagtide.sources.keyed import KeyedTable
from tagtide.sources.tables import Table


@dataclass(frozen=True)
class Changes:
    """Input days whose files are not yet loaded, with hashes from ``fingerprint_files_by_day``."""

    versions: dict[date | None, int]

    def __bool__(self) -> bool:
        return bool(self.versions)

    def select(self, rows: DataFrame) -> DataFrame:
        """Filter to the changed days, or return all rows if the table is not partitioned by day."""
        if None in self.versions:
            return rows
        return rows.filter(F.col("snapshot_date").isin(list(self.versions)))

    def from_day(self, first_day: date | None) -> "Changes":
        """Return the changes fully covered by loading the rows from ``first_day`` onward."""
        if first_day is None:
            return self
        return Changes(
            {
                day: version
                for day, version in self.versions.items()
                if day and day >= first_day
            }
        )


class LoadLog:
    """Two small metadata tables tracking a history table's snapshots and loaded input files."""

    def __init__(self, spark: SparkSession, folder: str, history: TableSpec):
        def make_log_table(suffix: str, ddl: str, resolve) -> KeyedTable:
            return KeyedTable(
                spark, folder, TableSpec(f"{history.name}_{suffix}", ddl), resolve
            )

        self._spark = spark
        self._is_kept = Table(spark, folder, history).exists()
        self._loads = make_log_table(
            "loads", "version bigint", lambda rows: rows.distinct()
        )
        self._snapshots = make_log_table(
            "snapshots",
            "queried_tag string, snapshot_date date, crawled boolean",
            _deduplicate_snapshots,
        )

    def exists(self) -> bool:
        return self._snapshots.exists()

    def snapshots(self) -> DataFrame:
        """Return each stored tag and day, and whether its rows were ``crawled`` or imported."""
        return self._snapshots.read()

    def changes(self, data_dir: str, spec: TableSpec) -> Changes:
        """Return new or changed input days, or all days if the history is new or was deleted."""
        current_versions = fingerprint_files_by_day(self._spark, data_dir, spec)
        if not self._is_kept:
            return Changes(current_versions)
        loaded_df = self._loads.read().filter(
            F.col("version").isin(list(current_versions.values()))
        )
        loaded_versions = {version for (version,) in loaded_df.collect()}
        return Changes(
            {
                day: version
                for day, version in current_versions.items()
                if version not in loaded_versions
            }
        )

    def record(self, snapshots_df: DataFrame, *changes: Changes) -> None:
        """Record a completed load. If the job stops before this, the next run repeats the load."""
        self._snapshots.upsert(snapshots_df)
        versions = pa.array(
            [version for change in changes for version in change.versions.values()],
            pa.int64(),
        )
        self._loads.upsert(
            self._spark.createDataFrame(pa.table({"version": versions})).coalesce(1)
        )


def _deduplicate_snapshots(rows: DataFrame) -> DataFrame:
    return rows.groupBy("queried_tag", "snapshot_date").agg(
        F.bool_or("crawled").alias("crawled")
    )
