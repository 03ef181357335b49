"""Merge-on-read tables with one current row per key, where upsert cost scales with batch size."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tagtide.execution import broadcast_if_small
from tagtide.schemas import TableSpec, conform_schema
from tagtide.sources.catalog import resolve_table_path
from tagtide.sources.files import Location, SupersededFolderCleaner

# Exceeding this segment count triggers compaction of the newest segments.
MAX_SEGMENTS = 16


class KeyedTable:
    """A single-writer table stored as ``batches=<first>-<last>`` segment folders.

    Each batch appends a segment without modifying the others. ``resolve`` deduplicates rows to one
    per key, on write and again when reading multiple segments. Its result must not depend on row
    order or duplicates, which makes upserts idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._schema = spec.schema
        self._resolve = resolve
        self._location = Location(spark, resolve_table_path(spark, folder, spec))
        self._retirement = SupersededFolderCleaner(self._location)
        if self._location.find("*.parquet") or self._location.find("shard_of_*"):
            raise ValueError(
                f"{self._location} is laid out otherwise; upsert it into a new table."
            )

    def exists(self) -> bool:
        return bool(self._segments())

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally filtered by ``keys_df``. A missing table reads as empty."""
        segments = self._segments()
        df = self._scan(segments)
        if keys_df is not None:
            df = df.join(broadcast_if_small(keys_df), keys_df.columns, "left_semi")
        return conform_schema(
            self._resolve(df) if len(segments) > 1 else df, self._schema
        )

    def upsert(self, df: DataFrame) -> None:
        segments = self._segments()
        batch_id = segments[-1][1] + 1 if segments else 0
        self._write(df, (batch_id, batch_id))
        if len(segments) >= MAX_SEGMENTS:
            self._compact([*segments, (batch_id, batch_id)])

    def _compact(self, segments: list[tuple[int, int]]) -> None:
        """Compact the newest segments, stopping at one larger than all newer segments combined.

        Each row is therefore rewritten about once every time the table doubles in size.
        """
        sizes = [(self._location / _name(segment)).size() for segment in segments]
        start = len(segments) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self._write(self._scan(segments[start:]), (segments[start][0], segments[-1][1]))
        for segment in segments[start:]:
            self._retirement.retire(_name(segment))

    def _write(self, df: DataFrame, segment: tuple[int, int]) -> None:
        staging_dir = self._location / "_pending" / uuid.uuid4().hex
        deduplicated_df = self._resolve(conform_schema(df, self._schema))
        conform_schema(deduplicated_df, self._schema).write.parquet(str(staging_dir))
        staging_dir.rename(self._location / _name(segment))
        self._retirement.claim([_name(segment)])

    def _segments(self) -> list[tuple[int, int]]:
        """List active segments, oldest first, skipping compacted ones that await cleanup."""
        names = self._location.find("batches=*")
        batch_ranges = (
            tuple(map(int, name.partition("=")[2].split("-"))) for name in names
        )
        active_segments = []
        for first, last in sorted(
            batch_ranges, key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if not active_segments or first > active_segments[-1][1]:
                active_segments.append((first, last))
        return active_segments

    def _scan(self, segments: Sequence[tuple[int, int]]) -> DataFrame:
        if not segments:
            return conform_schema(self._spark.range(0).select(), self._schema).limit(0)
        paths = (f"{self._location}/{_name(segment)}" for segment in segments)
        return self._spark.read.schema(self._schema).parquet(*paths)


def _name(segment: tuple[int, int]) -> str:
    return "batches={}-{}".format(*segment)
