"""Jobs for latent semantic analysis (LSA) of titles and clustering of precomputed embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.functions.vectors import is_valid_vector, l2_normalize
from tagtide.operators import kmeans, lsa
from tagtide.operators.lsa import DIMS
from tagtide.operators.ranking import top_per_group
from tagtide.operators.svd import MAX_PASSES
from tagtide.operators.terms import WHOLE_CORPUS
from tagtide.operators.topics import CLUSTERS
from tagtide.plans.text import read_corpus, read_rules
from tagtide.schemas import EMBEDDINGS, QUESTION_TEXTS
from tagtide.sources.inputs import read_table

EMBEDDING_DIMS = 64


def lsa_components(
    spark: SparkSession,
    data_dir: str,
    *,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
    settings_dir: str | None = None,
) -> DataFrame:
    """Fit LSA on all titles and return each term's loading on each component."""
    latent_space = _fit_title_space(
        spark, data_dir, dims, seed, max_passes, settings_dir
    )
    return (
        lsa.get_loadings(latent_space)
        .join(latent_space.spectrum, ["corpus", "axis"])
        .select("axis", "term", "loading", "singular_value")
    )


def lsa_vectors(
    spark: SparkSession,
    data_dir: str,
    *,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
    settings_dir: str | None = None,
) -> DataFrame:
    """Project each title onto ``lsa_components`` and L2-normalize; zero vectors stay zero."""
    latent_space = _fit_title_space(
        spark, data_dir, dims, seed, max_passes, settings_dir
    )
    vectors = lsa.project_to_unit_vectors(latent_space.matrix, latent_space.axes)
    return vectors.select(F.col("doc_id").alias("question_id"), "vector")


def explained_variance(
    spark: SparkSession,
    data_dir: str,
    *,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
    settings_dir: str | None = None,
) -> DataFrame:
    """Report the title variance explained by the leading components, to help choose ``dims``."""
    latent_space = _fit_title_space(
        spark, data_dir, dims, seed, max_passes, settings_dir
    )
    ratios = lsa.compute_explained_variance(latent_space).drop("corpus", "converged")
    return ratios.withColumn("percent", F.floor(F.col("ratio") * 100).cast("int"))


def topic_map(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = 0,
    max_passes: int = MAX_PASSES,
    settings_dir: str | None = None,
) -> DataFrame:
    """Project every title onto the 2D principal plane, which best preserves pairwise distances."""
    latent_space = _fit_title_space(
        spark, data_dir, DIMS, seed, max_passes, settings_dir
    )
    points = lsa.project_to_principal_plane(latent_space)
    return (
        read_table(spark, data_dir, QUESTION_TEXTS)
        .join(points.withColumnRenamed("doc_id", "question_id"), "question_id")
        .select("question_id", "tag", "x", "y")
    )


def kmeans_fixed_start(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = CLUSTERS,
    iterations: int = 20,
    dims: int = EMBEDDING_DIMS,
) -> DataFrame:
    """Run k-means on L2-normalized embeddings, initializing centroids from the lowest IDs.

    The result is deterministic regardless of the size of the Spark cluster.
    """
    vectors = _read_valid_embeddings(spark, data_dir, dims).withColumn(
        "vector", l2_normalize(F.col("vector"))
    )
    sorted_vectors = F.sort_array(F.collect_list(F.struct("doc_id", "vector")))[
        "vector"
    ]
    initial_centroids = (
        top_per_group(vectors, ["corpus"], ["doc_id"], clusters)
        .groupBy("corpus")
        .agg(F.lit(clusters).alias("k"), sorted_vectors.alias("centroids"))
    )
    models = kmeans.fit_models(
        vectors, initial_centroids, iterations, tolerance=0.0, allow_empty=True
    )
    assignments = kmeans.assign(vectors, models)
    return assignments.select(F.col("doc_id").alias("vec_id"), "cluster", "sq_distance")


def cluster_inertia(
    spark: SparkSession, data_dir: str, *, dims: int = EMBEDDING_DIMS
) -> DataFrame:
    """Compute cluster sizes and sums of squared errors, using embedding labels as clusters."""
    return kmeans.inertia(
        _read_valid_embeddings(spark, data_dir, dims).filter(
            F.col("cluster").isNotNull()
        )
    )


def _fit_title_space(
    spark: SparkSession,
    data_dir: str,
    dims: int,
    seed: int,
    max_passes: int,
    settings_dir: str | None,
) -> lsa.LatentSpace:
    titles = read_corpus(spark, data_dir, "title")
    return lsa.fit_latent_space(
        titles, read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )


def _read_valid_embeddings(spark: SparkSession, data_dir: str, dims: int) -> DataFrame:
    """Read the embeddings that have exactly ``dims`` finite values."""
    embeddings = read_table(spark, data_dir, EMBEDDINGS)
    return embeddings.filter(is_valid_vector(F.col("embedding"), dims)).select(
        F.lit(WHOLE_CORPUS).alias("corpus"),
        F.col("vec_id").alias("doc_id"),
        F.col("embedding").alias("vector"),
        F.col("label").alias("cluster"),
    )
