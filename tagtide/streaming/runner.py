"""Helpers for reading tables as streams and running streaming queries until termination."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tagtide.execution import materialize, resolve_output_dir, scratch_scope
from tagtide.schemas import TableSpec
from tagtide.sources.catalog import resolve_folder_path, resolve_table_path
from tagtide.sources.files import Location
from tagtide.sources.keyed import KeyedTable
from tagtide.sources.tables import Table

_POLL_SECONDS = 1


@dataclass
class StreamJob:
    """Input and output directories and trigger settings for a streaming job."""

    spark: SparkSession
    data_dir: str
    output_dir: str | None
    files_per_batch: int | None
    every: str | None

    def __post_init__(self) -> None:
        self.output_dir = resolve_output_dir(self.spark, self.output_dir)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        reader = self.spark.readStream.schema(spec.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = resolve_table_path(self.spark, self.data_dir, spec)
        if Location(self.spark, path).is_file():
            # The file source requires a directory or a glob, so pass a single file as a glob.
            directory, _, filename = path.rpartition("/")
            path = f"{directory}/{{{filename}}}"
        return reader.parquet(path)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.output_dir, spec)

    def keyed(
        self, spec: TableSpec, resolve: Callable[[DataFrame], DataFrame]
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.output_dir, spec, resolve)

    def run(self, **writers: DataStreamWriter) -> None:
        """Run the writers concurrently, each checkpointed under its name, until all terminate."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        queries = []
        try:
            for name, writer in writers.items():
                checkpoint = f"{resolve_folder_path(self.spark, self.output_dir)}/_checkpoints/{name}"
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                )
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()


def foreach_batch_writer(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch of new or updated rows.

    Each batch is preprocessed and materialized so it is computed only once. Intermediate results
    are cleaned up after every batch, so they do not accumulate in a long-running job.
    """

    def handle_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope(batch.sparkSession):
            process_batch(materialize(preprocess(batch)))

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)
