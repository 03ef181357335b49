"""Helpers for materializing intermediate results, join hints and parallelism."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from itertools import accumulate
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.sources.files import Location

logger = logging.getLogger(__name__)

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Maximum on-disk Parquet size for the broadcast side of a join.
BROADCAST_FILE_BYTES = 8 << 20
# Narrow rows use far more memory than disk, so a row limit also applies above 1/8 of that size.
BROADCAST_ROWS = 500_000
# Typical Parquet row group size. A row group is the smallest unit a scan task reads.
ROW_GROUP_BYTES = 128 << 20

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
# Concurrent partition writers per task, and the row group size each writer buffers.
OPEN_FILES, OPEN_FILE_BYTES = 32, 16 << 20

_scratch_name = ContextVar("scratch_name", default=uuid.uuid4().hex)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured outside local mode."""
    if shared_dir := spark.conf.get(SHARED_DIR_CONFIG_KEY, None):
        return shared_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors can reach."
        )
    return _get_local_temp_dir()


def resolve_output_dir(spark: SparkSession, chosen: str | None) -> str:
    """Return ``chosen`` if set, otherwise a new path under the shared directory."""
    output_dir = str(
        chosen or f"{get_shared_dir(spark)}/tagtide-output-{uuid.uuid4().hex}"
    )
    logger.info("Storing tables in %s", output_dir)
    return output_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[str]:
    """Use a new scratch directory for data materialized in the block, and delete it on exit.

    Output tables are kept, but any unsaved result must be consumed inside the block.
    """
    token = _scratch_name.set(uuid.uuid4().hex)
    scratch_dir = _get_scratch_root(spark)
    try:
        yield scratch_dir
    finally:
        _scratch_name.reset(token)
        Location(spark, scratch_dir).remove()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss and gives the optimizer size statistics. It
    also lets adaptive query execution split skewed keys in a later join, which it cannot do
    directly after an aggregation. Filters on ``partition_by`` benefit from partition pruning.
    """
    spark = df.sparkSession
    path = f"{_get_scratch_root(spark)}/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that are no longer needed.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            Location(df.sparkSession, path).remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in Spark's internal row format.

    Unlike ``materialize``, this provides no size statistics, but it is faster for dense vectors
    and preserves variant values exactly.
    """
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the input files are small. Assumes ``df`` does not expand its input.

    Otherwise the join is left to Spark, which shuffles it and splits skewed keys.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def hint_lookup_join(lookup_df: DataFrame) -> DataFrame:
    """Hint a narrow lookup table with unique keys as the build side of a hash join.

    If it is too large to broadcast, both sides are shuffled, but the wide side is never sorted.
    """
    return lookup_df.hint("broadcast" if fits_broadcast(lookup_df) else "shuffle_hash")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` are within the broadcast limits."""
    return _files_within_size_limit(df, BROADCAST_FILE_BYTES // 8) or (
        _files_within_size_limit(df, BROADCAST_FILE_BYTES)
        and df.count() <= BROADCAST_ROWS
    )


def has_low_parallelism(df: DataFrame) -> bool:
    """Return whether a scan has too few row groups to use all cores, making it cheap to shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return len(df.inputFiles()) < cores and _files_within_size_limit(
        df, cores * ROW_GROUP_BYTES
    )


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the total input file size is at most one row group."""
    return _files_within_size_limit(df, ROW_GROUP_BYTES)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan would leave cores idle. Larger inputs are unchanged."""
    if has_low_parallelism(df):
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
    return df


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let tasks write to ``OPEN_FILES`` partitions concurrently instead of sorting rows first.

    Once a task exceeds that limit, Spark sorts only the remaining rows. An existing session limit
    takes precedence. The setting is never reverted, since writes planned under it would then fail.
    """
    if spark.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None:
        spark.conf.set(MAX_WRITERS_CONFIG_KEY, OPEN_FILES)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so straggler tasks don't leave the cluster idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tagtide-")


def _get_scratch_root(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark)}/tagtide-scratch-{_scratch_name.get()}"


def _files_within_size_limit(df: DataFrame, max_bytes: int) -> bool:
    files = df.inputFiles()
    sizes = (Location(df.sparkSession, unquote(file)).size() for file in files)
    return bool(files) and all(total <= max_bytes for total in accumulate(sizes))
