"""Sparse document-term matrix, partitioned into groups of documents that each fit in a task.

Vocabulary-sized data is never broadcast or collected. To multiply by a dense matrix with one row
per term, a join sends each group only the rows for the terms it uses. Products with one row per
document are computed per block. Repeated products that only aggregate by term are computed per
band. A band is the size of many blocks and stays cached in a compact format between passes. Bands
with many terms process the dense matrix in narrow column panels, so memory usage does not grow
with the vocabulary.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize, release_materialized
from tagtide.functions.numbers import integer_divide
from tagtide.operators.batches import union_batches
from tagtide.operators.dense import (
    PARTIAL_DDL,
    ROWS_PER_SHARD,
    GroupKey,
    group_within_partitions,
    partition_round_robin,
    iter_copied_batches,
    in_row_order,
    sort_within_groups,
    serialize_array,
    iter_sorted_groups,
    take_rows,
    to_table,
    unpacked,
)

# A block's load is its non-zero count plus a per-document overhead for the dense output row.
# Common terms are replicated to every block, so blocks start small to use the available cores,
# then grow with the square root of the corpus size, up to the limit.
LOAD_PER_DOCUMENT = 4
SMALL_BLOCK_LOAD = 30_000
MAX_BLOCK_LOAD = 500_000
MAX_TASK_LOAD = 16 * MAX_BLOCK_LOAD
# Each pass shuffles term rows to and from every band, so add more bands only when these are full.
MAX_SMALL_BANDS = 8
# Approximate limit on the number of dense matrix values that a band processes at once.
MAX_PANEL_VALUES = 6_000_000

_CELLS_PER_STEP = 1024
# Number of panel columns that a band slice is multiplied by at a time.
_COLUMNS_PER_STRIPE = 48
# Maximum number of output parts per block product, and the minimum chunk size used to split it.
_PARTS_PER_BLOCK, _ROWS_PER_PART = 16, 2048
_SLICE_DDL = (
    "corpus string, band bigint, n_features bigint, piece bigint, place bigint, "
    "terms array<bigint>, lengths binary, columns binary, weights binary"
)


@dataclass(frozen=True)
class Block:
    """A task-local sparse matrix in coordinate (COO) format, sorted by row."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, documents: pa.Table) -> tuple[np.ndarray, "Block"]:
        """Return the sorted document IDs and a block of their vectors in the same order."""
        documents = _sort_by_id(documents)
        terms, weights = (
            documents[name].combine_chunks() for name in ("terms", "weights")
        )
        rows = np.repeat(np.arange(len(terms)), terms.value_lengths().to_numpy())
        block = cls(
            len(terms), rows, terms.flatten().to_numpy(), weights.flatten().to_numpy()
        )
        return documents["doc_id"].to_numpy(), block

    @classmethod
    def slices(cls, documents: pa.Table) -> Iterator["Block"]:
        """Yield slices in ID order, each up to about ``MAX_BLOCK_LOAD`` not counting empty rows."""
        documents = _sort_by_id(documents)
        row_ends = np.cumsum(pc.list_value_length(documents["terms"]).to_numpy())
        splits = np.arange(0, row_ends[-1], MAX_BLOCK_LOAD // (1 + LOAD_PER_DOCUMENT))[
            1:
        ]
        for start, end in pairwise(
            sorted({0, *np.searchsorted(row_ends, splits, "right"), len(row_ends)})
        ):
            yield cls.of(documents.slice(start, end - start))[1]

    @classmethod
    def of_band(cls, band: pa.Table) -> Iterator[tuple[np.ndarray, "Block"]]:
        """Deserialize each slice into ``(terms, block)``; block columns index into ``terms``."""
        for row in np.lexsort((band["place"].to_numpy(), band["piece"].to_numpy())):
            lengths = unpacked(band["lengths"][row])
            entries = unpacked(band["columns"][row]), unpacked(band["weights"][row])
            rows = np.repeat(np.arange(len(lengths)), lengths)
            yield band["terms"][row].values.to_numpy(), cls(
                len(lengths), rows, *entries
            )

    def steps(self, chunk_size: int = _CELLS_PER_STEP) -> Iterator["Block"]:
        """Yield consecutive chunks of rows. The default size is small enough for ``gram``."""
        for start, end in pairwise([*range(0, self.height, chunk_size), self.height]):
            span = slice(*np.searchsorted(self.rows, [start, end]))
            yield Block(
                end - start,
                self.rows[span] - start,
                self.columns[span],
                self.values[span],
            )

    def without_empty_rows(self) -> "Block":
        nonempty_rows, rows = np.unique(self.rows, return_inverse=True)
        return Block(len(nonempty_rows), rows, self.columns, self.values)

    def transposed(self, width: int) -> "Block":
        order = np.argsort(self.columns, kind="stable")
        return Block(width, self.columns[order], self.rows[order], self.values[order])

    def times(self, dense: np.ndarray) -> np.ndarray:
        product = np.zeros((self.height, dense.shape[1]))
        self.add_product(dense, product)
        return product

    def times_shards(self, shards: Iterable[pa.Table]) -> np.ndarray | None:
        """Multiply by a dense matrix sharded by row range. Return None if there are no shards."""
        return self._times_ranges(map(in_row_order, shards))

    def times_in_parts(self, shards: Iterable[pa.Table]) -> Iterator[np.ndarray]:
        """Yield the rows of ``times_shards`` in order, in at most ``_PARTS_PER_BLOCK`` chunks.

        Only the smaller of the dense matrix and the product is held fully in memory.
        """
        if len(np.unique(self.columns)) >= self.height:
            if (product := self.times_shards(shards)) is not None:
                yield product
        elif ranges := list(map(in_row_order, shards)):
            for chunk in self.steps(
                max(_ROWS_PER_PART, ceil(self.height / _PARTS_PER_BLOCK))
            ):
                yield chunk._times_ranges(ranges)

    def _times_ranges(
        self, ranges: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> np.ndarray | None:
        product = None
        for terms, factor in ranges:
            if product is None:
                product = np.zeros((self.height, factor.shape[1]))
            in_range = np.flatnonzero(
                (terms[0] <= self.columns) & (self.columns <= terms[-1])
            )
            columns = np.searchsorted(terms, self.columns[in_range])
            submatrix = Block(
                self.height, self.rows[in_range], columns, self.values[in_range]
            )
            submatrix.add_product(factor, product)
        return product

    def add_product(self, dense: np.ndarray, out: np.ndarray, out_rows=None) -> None:
        """Add the product to ``out`` in place, optionally at the distinct indices ``out_rows``.

        Rows with the same non-zero count are multiplied together in batches that fit the CPU cache.
        """
        out_rows = np.arange(self.height) if out_rows is None else out_rows
        lengths = np.bincount(self.rows, minlength=self.height)
        row_starts = np.cumsum(lengths) - lengths
        for length in np.unique(lengths[lengths > 0]):
            bucket = np.flatnonzero(lengths == length)
            batch_size = max(1, _CELLS_PER_STEP // length)
            for rows in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                indices = row_starts[rows, None] + np.arange(length)
                gathered = dense[self.columns[indices]]
                out[out_rows[rows]] += np.einsum(
                    "rc,rcw->rw", self.values[indices], gathered
                )

    def add_gram_product(
        self, dense: pa.ChunkedArray, out: np.ndarray, indices: np.ndarray
    ) -> None:
        """Add X^T X times the rows of ``dense`` at ``indices`` to the same rows of ``out``.

        Columns are processed in stripes to avoid full-width intermediates per term or document.
        """
        nonempty = self.without_empty_rows()
        transposed = nonempty.transposed(len(indices))
        for start in range(0, out.shape[1], _COLUMNS_PER_STRIPE):
            stripe = slice(start, start + _COLUMNS_PER_STRIPE)
            sums = out[:, stripe]
            transposed.add_product(
                nonempty.times(take_rows(dense, indices, stripe)), sums, indices
            )

    def gram(self, width: int) -> np.ndarray:
        """Compute X^T X for a block small enough to densify. Duplicate entries are summed."""
        dense = np.zeros((self.height, width))
        np.add.at(dense, (self.rows, self.columns), self.values)
        return dense.T @ dense


@dataclass(frozen=True)
class BlockProduct:
    """One ``part`` of a block's product with a dense matrix; ``values`` has a row per document."""

    corpus: pa.Scalar
    part: pa.Scalar
    doc_ids: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class BandedMatrix:
    """A matrix X partitioned into bands of rows, with a routing table of each band's terms."""

    slices: GroupedData
    routes: DataFrame
    tasks: int
    most_terms: int

    def gram_times(self, dense: DataFrame, width: int = 1) -> DataFrame:
        """Multiply X^T X by ``dense``, returning one partial sum per band and panel.

        Only ``dense`` is shuffled. ``width`` is its maximum vector length and affects only the
        number of panels.
        """

        def multiply_band(key: tuple, band: pa.Table, term_rows: pa.Table) -> pa.Table:
            if not len(term_rows) or not len(term_rows["vector"][0]):
                return pa.table({})
            terms = pd.Index(term_rows["row"].to_numpy())
            factor = term_rows["vector"]
            product = np.zeros((len(terms), len(factor[0])))
            for block_terms, block in Block.of_band(band):
                block.add_gram_product(factor, product, terms.get_indexer(block_terms))
            return to_table(
                key[0], product, terms, part=key[1], offset=term_rows["offset"][0]
            )

        num_panels = min(ceil(self.most_terms * width / MAX_PANEL_VALUES), width)
        panel_width = F.ceil(F.size("vector") / num_panels)
        routed = self.routes.join(dense, ["corpus", "row"])

        def multiply_panel(panel_index: int) -> DataFrame:
            offset = panel_width * panel_index
            panel_cols = {
                "offset": offset,
                "vector": F.slice("vector", offset + 1, panel_width),
            }
            factors = group_within_partitions(
                partition_round_robin(
                    routed.withColumns(panel_cols), F.col("group"), self.tasks
                )
            )
            return self.slices.cogroup(factors).applyInArrow(multiply_band, PARTIAL_DDL)

        return union_batches(*map(multiply_panel, range(num_panels)))


@dataclass(frozen=True)
class TermMatrix:
    """The TF-IDF vectors of all corpora with a non-empty vocabulary.

    ``rows`` holds the vectors with their ``block``, ``band`` and ``piece`` IDs. A piece is a
    sub-partition of a band and is no larger than a block. ``shapes`` holds ``n_samples`` and
    ``n_features`` for every corpus, including those with an empty vocabulary.
    """

    rows: DataFrame
    shapes: DataFrame
    max_blocks: int
    max_bands: int
    max_features: int
    tasks: int

    @classmethod
    def of(cls, vectors: DataFrame, vocabulary: DataFrame) -> "TermMatrix":
        """Group the vectors based only on the data, so results are independent of cluster size."""
        load = F.col("load")
        n_features = F.col("n_features")
        min_blocks = F.pow(2, F.rint(F.log2(load / SMALL_BLOCK_LOAD) / 2))
        num_blocks = F.ceil(F.greatest(min_blocks, load / MAX_BLOCK_LOAD))
        num_bands = F.ceil(
            F.greatest(
                F.least(min_blocks, F.lit(MAX_SMALL_BANDS)), load / MAX_TASK_LOAD
            )
        )
        shapes = materialize(
            vectors.select(
                "corpus", (F.size("terms") + LOAD_PER_DOCUMENT).alias("load")
            )
            .unionByName(vocabulary.select("corpus"), allowMissingColumns=True)
            .groupBy("corpus")
            .agg(
                F.count(load).alias("n_samples"),
                F.count_if(load.isNull()).alias("n_features"),
                F.sum(load).alias("load"),
            )
            .where(F.col("n_samples") > 0)
            .withColumns({"blocks": num_blocks, "bands": num_bands})
        )
        agg_exprs = (
            *map(F.max, ("blocks", "bands", n_features)),
            F.sum("blocks"),
            F.sum(load),
        )
        *maxima, total_blocks, total_load = shapes.agg(*agg_exprs).fillna(0).first()
        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(1, min(total_blocks, parallelism), total_load // MAX_TASK_LOAD)
        num_pieces = F.col("bands") * F.ceil(F.col("blocks") / F.col("bands"))
        rows = vectors.join(
            broadcast_if_small(shapes.where(n_features > 0)), "corpus"
        ).select(
            "corpus",
            F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"),
            F.pmod(F.xxhash64("doc_id"), F.col("bands")).alias("band"),
            F.pmod(F.xxhash64("doc_id"), num_pieces).alias("piece"),
            n_features,
            "doc_id",
            "terms",
            "weights",
        )
        return cls(
            rows, shapes.select("corpus", "n_samples", n_features), *maxima, num_tasks
        )

    @property
    def max_parts(self) -> int:
        """Exclusive upper bound on the part IDs from ``times``, which are unique per corpus."""
        return self.max_blocks * _PARTS_PER_BLOCK

    @contextmanager
    def in_bands(self) -> Iterator[BandedMatrix]:
        """Serialize the matrix into bands and cache it. Recomputing a lost band reshuffles it."""
        pieces = group_within_partitions(
            partition_round_robin(self.rows.drop("block"), F.col("piece"), self.tasks)
        )
        partitioned = partition_round_robin(
            pieces.applyInArrow(_pack_slices, _SLICE_DDL), F.col("band"), self.tasks
        )
        cached_slices = sort_within_groups(partitioned, "piece").persist()
        try:
            routes = materialize(_terms_by_group(cached_slices, "band"))
            max_terms = (
                routes.groupBy("corpus", "group").count().agg(F.max("count")).first()[0]
            )
            yield BandedMatrix(
                group_within_partitions(cached_slices),
                routes,
                self.tasks,
                max_terms or 1,
            )
            release_materialized(routes)
        finally:
            cached_slices.unpersist()

    def times(
        self, dense: DataFrame, finish: Callable[[BlockProduct], pa.Table], ddl: str
    ) -> DataFrame:
        """Multiply each block by ``dense`` and apply ``finish`` to each part of the product.

        A task reads a block's documents first, then streams their term rows one shard at a time.
        """

        def multiply_block(
            key: GroupKey, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            shards = iter_sorted_groups(batches, "shard")
            doc_ids, block = Block.of(next(shards))
            first_part = key[1].as_py() * _PARTS_PER_BLOCK
            for part, values in enumerate(block.times_in_parts(shards), first_part):
                part_doc_ids, doc_ids = np.split(doc_ids, [len(values)])
                yield from iter_copied_batches(
                    finish(BlockProduct(key[0], pa.scalar(part), part_doc_ids, values))
                )

        documents = self.rows.select("corpus", "block", "doc_id", "terms", "weights")
        routed = _terms_by_group(self.rows, "block").join(dense, ["corpus", "row"])
        shard = integer_divide("row", ROWS_PER_SHARD).alias("shard")
        factors = routed.select(
            "corpus", F.col("group").alias("block"), shard, "row", "vector"
        )
        operands = documents.withColumn("shard", F.lit(-1)).unionByName(
            factors, allowMissingColumns=True
        )
        blocks = sort_within_groups(
            partition_round_robin(operands, F.col("block"), self.tasks), "shard"
        )
        return group_within_partitions(blocks).applyInArrow(multiply_block, ddl)


def _pack_slices(key: tuple, documents: pa.Table) -> pa.Table:
    """Serialize documents to one row per slice, in the format read by ``Block.of_band``."""

    def downcast_and_serialize(values: np.ndarray) -> bytes:
        return serialize_array(values.astype(np.min_scalar_type(values.max(initial=0))))

    def to_row(slice_index: int, block: Block) -> dict:
        terms, columns = np.unique(block.columns, return_inverse=True)
        return metadata | {
            "place": slice_index,
            "terms": terms.astype(np.int64),
            "lengths": downcast_and_serialize(
                np.bincount(block.rows, minlength=block.height)
            ),
            "columns": downcast_and_serialize(columns),
            "weights": serialize_array(block.values),
        }

    (metadata,) = (
        documents.select(["corpus", "band", "n_features", "piece"])
        .slice(0, 1)
        .to_pylist()
    )
    return pa.Table.from_pylist(
        [to_row(*item) for item in enumerate(Block.slices(documents))]
    )


def _sort_by_id(documents: pa.Table) -> pa.Table:
    """Sort by ``doc_id``, avoiding a copy if the table is already sorted."""
    ids = documents["doc_id"].to_numpy()
    return documents if (ids[:-1] <= ids[1:]).all() else documents.sort_by("doc_id")


def _terms_by_group(df: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct terms of each group.

    Term 0 is always included, so groups of empty documents can still infer the product's width.
    """
    term_index = F.explode(F.array_append("terms", F.lit(0).cast("long"))).alias("row")
    return df.select("corpus", F.col(group_col).alias("group"), term_index).distinct()
