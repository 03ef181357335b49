"""Latent semantic analysis: project documents onto the leading singular vectors of their corpus."""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.functions.numbers import EPSILON
from tagtide.functions.vectors import dot
from tagtide.operators import dense, svd
from tagtide.operators.dense import DENSE_DDL, PARTIAL_DDL, sum_partials, to_table
from tagtide.operators.sparse import BlockProduct, TermMatrix
from tagtide.operators.terms import TermRules, fit_transform_tfidf

logger = logging.getLogger(__name__)

DIMS = 200

# Normalize vectors in place in batches of this size, to avoid holding a block in memory twice.
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LatentSpace:
    """The fitted axes of each corpus, and the TF-IDF matrix X that they were fitted on.

    ``axes`` has a ``vector`` of loadings per term, with the ``term_index`` stored in ``row``.
    ``spectrum`` has the ``singular_value`` of each ``axis``, and whether its fit ``converged``.
    """

    vocabulary: DataFrame
    matrix: TermMatrix
    axes: DataFrame
    spectrum: DataFrame


def fit_latent_space(
    documents: DataFrame,
    rules: TermRules,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int = svd.MAX_PASSES,
) -> LatentSpace:
    """Fit a vocabulary and ``dims`` axes per corpus, capped by its document and term counts."""
    vocabulary, vectors = fit_transform_tfidf(documents, rules)
    matrix = TermMatrix.of(vectors, vocabulary)
    if not matrix.max_features:
        logger.warning(
            "Empty vocabulary, so nothing is fitted: there are no documents, or no term is in at "
            "least %d and at most %g of them.",
            rules.min_df,
            rules.max_df,
        )
    axes, spectrum = svd.truncated_svd(matrix, vocabulary, dims, seed, max_passes)
    return LatentSpace(vocabulary, matrix, axes, spectrum)


def project_to_unit_vectors(matrix: TermMatrix, axes: DataFrame) -> DataFrame:
    """Project each document onto the axes as an L2-normalized ``vector``, or zero if negligible."""

    def normalize_block(product: BlockProduct) -> pa.Table:
        for start in range(0, len(product.values), _ROW_BATCH_SIZE):
            rows = product.values[start : start + _ROW_BATCH_SIZE]
            norms = np.linalg.norm(rows, axis=1, keepdims=True)
            rows[:] = np.divide(
                rows, norms, out=np.zeros_like(rows), where=norms >= EPSILON
            )
        return to_table(product.corpus, product.values, product.doc_ids)

    return matrix.times(axes, normalize_block, DENSE_DDL).withColumnRenamed(
        "row", "doc_id"
    )


def get_loadings(space: LatentSpace) -> DataFrame:
    """Return the axes in long format: one ``loading`` per ``axis`` and ``term``."""
    term_vectors = space.axes.withColumnRenamed("row", "term_index").join(
        space.vocabulary, ["corpus", "term_index"]
    )
    return term_vectors.select(
        "corpus", "term", F.posexplode("vector").alias("axis", "loading")
    )


def compute_explained_variance(space: LatentSpace) -> DataFrame:
    """Compute the cumulative explained variance ``ratio`` for each number of axes, ``dims``.

    An axis's mean square follows from its singular value and its mean from the column sums of X,
    so no document has to be projected.
    """
    entries = F.inline(F.arrays_zip("terms", "weights")).alias("row", "weight")
    column_stats = materialize(
        space.matrix.rows.select("corpus", entries)
        .groupBy("corpus", "row")
        .agg(F.sum("weight").alias("sum"), F.sum(F.col("weight") ** 2).alias("squares"))
    )
    totals = column_stats.groupBy("corpus").agg(
        F.sum("squares").alias("squares"),
        F.sum(F.col("sum") ** 2).alias("squared_sums"),
    )
    axis_sums = (
        column_stats.join(space.axes, ["corpus", "row"])
        .select("corpus", "sum", F.posexplode("vector").alias("axis", "loading"))
        .groupBy("corpus", "axis")
        .agg(F.sum(F.col("sum") * F.col("loading")).alias("axis_sum"))
    )
    n_samples = F.col("n_samples")
    scatter = F.col("singular_value") ** 2 - F.col("axis_sum") ** 2 / n_samples
    explained = F.sum(F.greatest(scatter, F.lit(0.0))).over(
        Window.partitionBy("corpus").orderBy("axis")
    )
    return (
        space.spectrum.join(axis_sums, ["corpus", "axis"])
        .join(totals, "corpus")
        .join(space.matrix.shapes, "corpus")
        .select(
            "corpus",
            (F.col("axis") + 1).alias("dims"),
            "n_samples",
            "n_features",
            F.try_divide(
                explained, F.col("squares") - F.col("squared_sums") / n_samples
            ).alias("ratio"),
            "converged",
        )
    )


def project_to_principal_plane(space: LatentSpace) -> DataFrame:
    """Return each document's centred ``x`` and ``y`` along the first two principal components.

    Centring is a rank-one update to X, so the components are computed within the latent space.
    """

    def compute_moments(product: BlockProduct) -> pa.Table:
        values = product.values
        sums = product.values.sum(axis=0, keepdims=True)
        augmented_gram = np.block([[values.T @ values, sums.T], [sums, len(values)]])
        return to_table(product.corpus, augmented_gram, part=product.part, offset=0)

    def fit_principal_plane(key: tuple, table: pa.Table) -> pa.Table:
        _, total = sum_partials(table)
        mean = total[-1, :-1] / total[-1, -1]
        covariance = total[:-1, :-1] / total[-1, -1] - np.outer(mean, mean)
        _, components = dense.leading_eigenpairs(covariance, 2)
        centre = mean @ components
        pc1 = components[:, 0]
        pc2 = components[:, 1]
        return pa.table(
            {"corpus": [key[0]], "across": [pc1], "up": [pc2], "centre": [centre]}
        )

    def to_coordinates(product: BlockProduct) -> pa.Table:
        return to_table(product.corpus, product.values, product.doc_ids)

    matrix = space.matrix
    axes = space.axes.filter(F.size("vector") >= 2)
    partials = dense.narrow_parts(
        matrix.times(axes, compute_moments, PARTIAL_DDL), matrix.max_parts
    )
    plane_ddl = (
        "corpus string, across array<double>, up array<double>, centre array<double>"
    )
    planes = partials.groupBy("corpus").applyInArrow(fit_principal_plane, plane_ddl)
    planes = broadcast_if_small(materialize(planes))
    projection = F.array(
        *(dot(F.col("vector"), F.col(name)) for name in ("across", "up"))
    )
    plane_axes = axes.join(planes, "corpus").select(
        "corpus", "row", projection.alias("vector")
    )
    x, y = (F.col("vector")[i] - F.col("centre")[i] for i in (0, 1))
    return (
        matrix.times(plane_axes, to_coordinates, DENSE_DDL)
        .join(planes.select("corpus", "centre"), "corpus")
        .select("corpus", F.col("row").alias("doc_id"), x.alias("x"), y.alias("y"))
    )
