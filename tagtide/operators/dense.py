"""Dense matrices as DataFrames: one ``vector`` per ``corpus`` and ``row``.

Tasks process them as NumPy arrays. Partial sums also carry a ``part`` index and are added in that
order, so results are bitwise reproducible regardless of task completion order. A partial sum may
cover only a range of columns, starting at its ``offset``.
"""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tagtide.functions.numbers import integer_divide

DENSE_DDL = "corpus string, row bigint, vector array<double>"
PARTIAL_DDL = f"{DENSE_DDL}, part bigint, offset bigint"

# Spark streams a group in batches only if the function's key has a complete type annotation.
GroupKey = tuple[pa.Scalar, ...]

# Maximum number of partial sums added per task, and maximum rows in each.
FAN_IN = 16
ROWS_PER_SHARD = 4096

# Copy vectors in batches of this size, because a worker retains much of the memory that it frees.
_ROWS_PER_COPY = 512


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a two-dimensional array."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    values = [chunk.flatten().to_numpy() for chunk in chunks]
    return (values[0] if len(values) == 1 else np.concatenate(values)).reshape(
        len(vectors), -1
    )


def take_rows(
    vectors: pa.ChunkedArray, indices: np.ndarray, columns: slice = slice(None)
) -> np.ndarray:
    """Select rows and columns of ``to_matrix(vectors)`` without copying the full matrix."""
    result = np.zeros((len(indices), len(vectors[0].values[columns])))
    start = 0
    for chunk in filter(len, vectors.chunks):
        in_chunk = (start <= indices) & (indices < start + len(chunk))
        result[in_chunk] = to_matrix(chunk)[indices[in_chunk] - start, columns]
        start += len(chunk)
    return result


def to_table(
    corpus: pa.Scalar | str, matrix: np.ndarray, row_ids=None, **constants
) -> pa.Table:
    """Convert a matrix to a table with the ``DENSE_DDL`` schema, plus any constant columns."""
    n_rows, n_cols = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * n_cols
    return pa.table(
        {
            "corpus": pa.repeat(corpus, n_rows),
            "row": pa.array(
                np.arange(n_rows) if row_ids is None else row_ids, pa.int64()
            ),
            "vector": pa.ListArray.from_arrays(offsets, matrix.ravel()),
            **{name: pa.repeat(value, n_rows) for name, value in constants.items()},
        }
    )


def iter_copied_batches(table: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield small copied batches. Spark retains the last one, so a view would pin the table."""
    for batch in table.to_batches(_ROWS_PER_COPY):
        yield batch.take(np.arange(len(batch)))


def serialize_array(array: np.ndarray) -> bytes:
    """Serialize an array to one binary value, for arrays that Spark only passes between tasks."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def to_binary_column(array: np.ndarray) -> pa.Array:
    """Wrap ``serialize_array`` output in a single-row column, avoiding Arrow's builder copies."""
    value = serialize_array(array)
    offsets = np.array([0, len(value)], np.int32)
    return pa.Array.from_buffers(
        pa.binary(), 1, [None, *map(pa.py_buffer, (offsets, value))]
    )


def unpacked(value: pa.BinaryScalar) -> np.ndarray:
    return np.load(pa.BufferReader(value.as_buffer()))


def in_row_order(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted row IDs of one corpus and its matrix in the same order."""
    row_ids = table["row"].to_numpy()
    order = np.argsort(row_ids)
    return row_ids[order], to_matrix(table["vector"])[order]


def sum_partials(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Add up partial sums, returning sorted row IDs and a matrix like ``in_row_order``."""
    row_ids, row_indices = np.unique(table["row"].to_numpy(), return_inverse=True)
    parts = table["part"].to_numpy()
    offsets = table["offset"].to_numpy()
    ends = offsets + pc.list_value_length(table["vector"]).to_numpy()
    total = np.zeros((len(row_ids), ends.max()))
    for part in np.unique(parts):
        for offset in np.unique(offsets[parts == part]):
            mask = (parts == part) & (offsets == offset)
            values = to_matrix(table["vector"].filter(mask))
            total[row_indices[mask], offset : offset + values.shape[1]] += values
    return row_ids, total


def accumulate_partial(total: np.ndarray, row_ids: np.ndarray, part: pa.Table) -> None:
    """Add one partial sum in place to ``total``, whose rows match the sorted ``row_ids``."""
    for start in range(0, len(part), _ROWS_PER_COPY):
        batch_row_ids, values = sum_partials(part.slice(start, _ROWS_PER_COPY))
        total[np.searchsorted(row_ids, batch_row_ids), : values.shape[1]] += values


def leading_eigenpairs(
    symmetric: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues, with noise set to 0, and their eigenvectors."""
    values, vectors = np.linalg.eigh(symmetric)
    values = np.where(values > 1e-13 * values[-1], values, 0.0)
    return values[::-1][:count], vectors[:, ::-1][:, :count]


def partition_round_robin(
    df: DataFrame, number: Column, num_partitions: int
) -> DataFrame:
    """Assign groups of rows, keyed by corpus and ``number``, to partitions round-robin.

    The groups are few and large, so hashing would give some tasks three times the work of others.
    """
    partition_id = F.pmod(F.hash("corpus") + number, num_partitions).cast("int")
    # Re-aliasing the columns lets a cogroup disambiguate two sides that share their lineage.
    keyed = df.toDF(*df.columns).withColumns({"number": number, "task": partition_id})
    return keyed.repartitionById(num_partitions, "task")


def group_within_partitions(partitioned: DataFrame) -> GroupedData:
    """Group ``partition_round_robin`` output with no shuffle. Keys start with corpus and number."""
    return partitioned.groupBy("corpus", "number", "task")


def sort_within_groups(partitioned: DataFrame, column: str) -> DataFrame:
    """Sort each group from ``partition_round_robin`` by ``column`` without a shuffle."""
    return partitioned.sortWithinPartitions("corpus", "number", "task", column)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.Table]:
    """Yield one table per value of ``column`` from a group sorted by ``sort_within_groups``."""
    buffered, current_key = [], None
    for batch in filter(len, batches):
        keys = batch[column].to_numpy()
        for start, end in pairwise([0, *np.flatnonzero(np.diff(keys)) + 1, len(batch)]):
            if buffered and keys[start] < current_key:
                raise ValueError(f"Rows must be ordered by {column}.")
            if buffered and keys[start] > current_key:
                yield pa.Table.from_batches(buffered)
                buffered = []
            buffered.append(batch.slice(start, end - start))
            current_key = keys[start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def narrow_parts(partials: DataFrame, parts: int) -> DataFrame:
    """Tree-reduce partial sums until at most ``FAN_IN`` of the ``parts`` remain per row."""

    def merge_partials(key: tuple, table: pa.Table) -> pa.Table:
        row_ids, total = sum_partials(table)
        return to_table(key[0], total, row_ids, part=key[-1], offset=0)

    shard = integer_divide("row", ROWS_PER_SHARD).alias("shard")
    return tree_reduce(partials, parts, ["corpus", shard], merge_partials)


def tree_reduce(
    partials: DataFrame, parts: int, keys: Sequence[Column | str], merge: Callable
) -> DataFrame:
    """Tree-reduce rows until at most ``FAN_IN`` of the ``parts`` remain per group of ``keys``.

    ``merge`` receives the keys followed by the index of the merged part, and the rows to merge.
    """
    while parts > FAN_IN:
        groups = partials.groupBy(*keys, integer_divide("part", FAN_IN).alias("merged"))
        partials = groups.applyInArrow(merge, partials.schema)
        parts = -(-parts // FAN_IN)
    return partials
