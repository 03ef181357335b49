"""The leading right singular vectors of each corpus's sparse matrix X, uncentred.

One pass sums the Gram matrix of X with its columns folded into a few slots per wanted vector. The
eigenvectors of that count sketch (Clarkson and Woodruff, 2013) start a subspace iteration (Halko,
Martinsson and Tropp, 2011), which runs until the residuals on the whole of X are small. The basis Q
is sharded by term, and shards meet only in the small matrix of their cross products, so no
vocabulary is too large. MLlib's SVD holds its basis on one machine, and its PCA centres the data.
"""

import logging
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize, release_materialized
from tagtide.functions.numbers import integer_divide
from tagtide.operators import dense
from tagtide.operators.batches import union_batches
from tagtide.operators.dense import (
    DENSE_DDL,
    PARTIAL_DDL,
    sum_partials,
    serialize_array,
    to_table,
    unpacked,
)
from tagtide.operators.sparse import BandedMatrix, Block, TermMatrix

logger = logging.getLogger(__name__)

SLOTS_PER_VECTOR = 5
# Vectors carried beyond those asked for, which speeds up the convergence of the last ones.
OVERSAMPLING = 32
# Iteration ends once every vector's squared residual is below this part of its squared eigenvalue.
TOLERANCE = 0.01
MAX_PASSES = 50

# A prime, and a multiplier that scatters its residues (Park and Miller, 1993).
_PRIME, _MULTIPLIER = 2**31 - 1, 48_271


def truncated_svd(
    matrix: TermMatrix,
    vocabulary: DataFrame,
    dims: int,
    seed: int,
    max_passes: int = MAX_PASSES,
) -> tuple[DataFrame, DataFrame]:
    """The singular vectors, as a dense matrix, and the ``singular_value`` of each ``axis``.

    A corpus with fewer than ``dims`` documents or terms gets only that many. One that is not done
    after ``max_passes`` gets the best vectors found; that is logged, and ``converged`` is false.
    """
    if dims < 1 or max_passes < 1:
        raise ValueError(
            f"dims and max_passes must be positive, not {dims} and {max_passes}."
        )
    slots = SLOTS_PER_VECTOR * dims + OVERSAMPLING
    axes = []
    spectra = []
    spent = ()
    with matrix.in_bands() as bands:
        start = materialize(
            _compute_sketch_eigenvectors(
                matrix, bands, slots, dims + OVERSAMPLING, seed
            )
        )
        basis = _build_initial_basis(start, vocabulary, slots, seed)
        for passes in range(1, max_passes + 1):
            shards = materialize(
                _apply_gram_matrix(matrix, bands, basis, dims + OVERSAMPLING)
            )
            decisions = materialize(
                _compute_basis_transforms(
                    matrix, shards, dims, last=passes == max_passes
                )
            )
            release_materialized(*spent)
            is_done = F.col("strengths").isNotNull()
            counts = decisions.agg(F.count_if(is_done), F.count_if(~F.col("converged")))
            done, behind = counts.first()
            if done or not behind:
                axes.append(
                    materialize(
                        _apply_basis_transforms(shards, decisions.filter(is_done))
                    )
                )
                spectra.append(decisions.filter(is_done))
            if not behind:
                break
            basis = _apply_basis_transforms(shards, decisions.filter(~is_done))
            spent = (shards,) if done else (shards, decisions)
        else:
            logger.warning(
                "Axes of %d corpora have not converged in %d passes", behind, passes
            )
    release_materialized(start, shards)
    values = F.posexplode(F.transform("strengths", F.sqrt)).alias(
        "axis", "singular_value"
    )
    return union_batches(*axes), union_batches(*spectra).select(
        "corpus", values, "converged"
    )


def _hash_sign(term, seed: int):
    """A scattered +1 or -1 for each term index, the same for a column and for an array."""
    scattered = (term % _PRIME * _MULTIPLIER + seed % _PRIME) % _PRIME
    return scattered * scattered % _PRIME * scattered % _PRIME % 2 * 2 - 1


def _compute_sketch_eigenvectors(
    matrix: TermMatrix, bands: BandedMatrix, slots: int, width: int, seed: int
) -> DataFrame:
    """The leading eigenvectors of the sketch, with a row per slot."""

    def folded(terms: np.ndarray, block: Block) -> Block:
        values = block.values * _hash_sign(terms, seed)[block.columns]
        return Block(block.height, block.rows, (terms % slots)[block.columns], values)

    def gram(key: tuple, band: pa.Table) -> pa.Table:
        used = min(slots, band["n_features"][0].as_py())
        total = np.zeros((used, used))
        for terms, block in Block.of_band(band):
            for step in folded(terms, block).steps():
                total += step.gram(used)
        return to_table(key[0], total, part=key[1], offset=0)

    def solve(key: tuple, parts: pa.Table) -> pa.Table:
        return to_table(
            key[0], dense.leading_eigenpairs(sum_partials(parts)[1], width)[1]
        )

    partials = dense.narrow_parts(
        bands.slices.applyInArrow(gram, PARTIAL_DDL), matrix.max_bands
    )
    return partials.groupBy("corpus").applyInArrow(solve, DENSE_DDL)


def _build_initial_basis(
    start: DataFrame, vocabulary: DataFrame, slots: int, seed: int
) -> DataFrame:
    """The first basis. A slot's row is shared out among its terms by their frequency."""
    index = F.col("term_index")
    leaders = broadcast_if_small(
        vocabulary.filter(index < slots).select("corpus", index, "df")
    )
    terms = vocabulary.select("corpus", index, "df", (index % slots).alias("row"))
    shared_out = F.transform("vector", lambda value: value * F.col("share"))
    return (
        terms.join(leaders.toDF("corpus", "row", "leading_df"), ["corpus", "row"])
        .withColumn(
            "share", _hash_sign(index, seed) * F.col("df") / F.col("leading_df")
        )
        .join(broadcast_if_small(start), ["corpus", "row"])
        .select("corpus", index.alias("row"), shared_out.alias("vector"))
    )


def _apply_gram_matrix(
    matrix: TermMatrix, bands: BandedMatrix, basis: DataFrame, width: int
) -> DataFrame:
    """One pass over X. Per shard: its terms, their rows of [Q, XᵀXQ], and their cross products."""

    def paired(
        key: dense.GroupKey, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        terms, pair = _stack_basis_and_product(
            dense.iter_sorted_groups(batches, "part")
        )
        arrays = {"terms": terms, "pair": pair, "cross": pair.T @ pair}
        columns = {
            name: dense.to_binary_column(array) for name, array in arrays.items()
        }
        yield pa.record_batch({"corpus": [key[0]], "part": [key[1]]} | columns)

    images = dense.narrow_parts(bands.gram_times(basis, width), matrix.max_bands)
    # The basis comes before the parts of its image, which are then added as they arrive.
    both = images.unionByName(
        basis.withColumns({"part": F.lit(-1), "offset": F.lit(0)})
    )
    shards = dense.partition_round_robin(
        both, integer_divide("row", dense.ROWS_PER_SHARD), matrix.tasks
    )
    ddl = "corpus string, part bigint, terms binary, pair binary, cross binary"
    return dense.group_within_partitions(
        dense.sort_within_groups(shards, "part")
    ).applyInArrow(paired, ddl)


def _stack_basis_and_product(
    parts: Iterator[pa.Table],
) -> tuple[np.ndarray, np.ndarray]:
    """The terms of the first part, and its rows beside the sum of all further parts."""
    terms, pair = dense.in_row_order(next(parts))
    width = pair.shape[1]
    pair = np.pad(pair, [(0, 0), (0, width)])
    for part in parts:
        dense.accumulate_partial(pair[:, width:], terms, part)
    return terms, pair


def _compute_basis_transforms(
    matrix: TermMatrix, shards: DataFrame, dims: int, last: bool
) -> DataFrame:
    """Per corpus, how to ``mix`` the columns of its shards; with ``strengths`` if that is final."""

    def total(parts: pa.Table) -> np.ndarray:
        return sum(map(unpacked, parts.sort_by("part")["cross"]))

    def add(key: tuple, parts: pa.Table) -> pa.Table:
        return pa.table(
            {
                "corpus": [key[0]],
                "part": [key[1]],
                "cross": [serialize_array(total(parts))],
            }
        )

    def decide(key: tuple, parts: pa.Table) -> pa.Table:
        mix, strengths, converged = _rayleigh_ritz(
            total(parts), min(dims, key[1].as_py()), last
        )
        strengths = pa.array([strengths], pa.list_(pa.float64()))
        columns = [[key[0]], [serialize_array(mix)], strengths, [converged]]
        return pa.table(columns, ["corpus", "mix", "strengths", "converged"])

    parts = ceil(matrix.max_features / dense.ROWS_PER_SHARD)
    ddl = "corpus string, mix binary, strengths array<double>, converged boolean"
    return (
        dense.tree_reduce(
            shards.select("corpus", "part", "cross"), parts, ["corpus"], add
        )
        .join(broadcast_if_small(matrix.shapes), "corpus")
        .groupBy("corpus", "n_samples")
        .applyInArrow(decide, ddl)
    )


def _apply_basis_transforms(shards: DataFrame, decisions: DataFrame) -> DataFrame:
    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for corpus, *arrays in zip(*batch.columns):
                terms, pair, mixture = map(unpacked, arrays)
                yield from to_table(corpus, pair @ mixture, terms).to_batches()

    decided = shards.join(broadcast_if_small(decisions), "corpus")
    return decided.select("corpus", "terms", "pair", "mix").mapInArrow(mix, DENSE_DDL)


def _rayleigh_ritz(
    cross: np.ndarray, dims: int, last: bool
) -> tuple[np.ndarray, np.ndarray | None, bool]:
    """Decide from the cross products of [Q, XᵀXQ] how to mix those columns.

    If the best vectors within Q have converged, or this is the last pass, the mix gives them and
    their eigenvalues come with it. Otherwise it gives their images, scaled to about length 1, as
    the next basis.
    """
    width = len(cross) // 2
    whiten = np.linalg.inv(np.linalg.cholesky(cross[:width, :width])).T
    strengths, vectors = dense.leading_eigenpairs(
        whiten.T @ cross[:width, width:] @ whiten, width
    )
    rotation = whiten @ vectors
    # A small shift keeps directions alive that X maps to zero, as when its rank is below dims.
    shift = 1e-6 * strengths[0]
    # An eigenvector's image is as long as its eigenvalue. No spare vector's image may be longer
    # than that of the last one kept, or a stronger direction is still hidden in it.
    squared_images = ((cross[width:, width:] @ rotation) * rotation).sum(axis=0)
    expected = np.maximum(strengths, strengths[:dims][-1]) + shift
    converged = bool((squared_images <= (1 + TOLERANCE) * expected**2).all())
    if converged or last:
        return (
            np.vstack([rotation, np.zeros_like(rotation)])[:, :dims],
            strengths[:dims],
            converged,
        )
    return np.vstack([shift * rotation, rotation]) / (strengths + shift), None, False
