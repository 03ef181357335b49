"""Jobs that find questions with similar titles, by the cosine distance of their TF-IDF vectors."""

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import similarity
from tagtide.operators.terms import fit_transform_tfidf
from tagtide.plans.text import read_corpus, read_rules

DUPLICATE_DISTANCE = 0.2
RELATED_DISTANCE = 0.5


def cosine_distances(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance: float = DUPLICATE_DISTANCE,
    settings_dir: str | None = None,
) -> DataFrame:
    """Find all pairs of questions with the same tag whose titles are within ``max_distance``."""
    vectors = _build_title_vectors(spark, data_dir, "tag", settings_dir)
    pairs = similarity.find_similar_documents(vectors, max_distance)
    return pairs.toDF("question_a", "question_b", "tag", "distance")


def duplicate_question_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance: float = DUPLICATE_DISTANCE,
    settings_dir: str | None = None,
) -> DataFrame:
    """Group near-duplicate questions within each tag as connected components of similar titles."""
    vectors = _build_title_vectors(spark, data_dir, "tag", settings_dir)
    groups = similarity.cluster_documents(vectors, max_distance)
    return groups.toDF("question_id", "tag", "group_id", "group_size")


def approx_related_questions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_distance: float = RELATED_DISTANCE,
    top: int = 5,
    settings_dir: str | None = None,
) -> DataFrame:
    """Find the nearest neighbors of every question, across all tags.

    The results are exact even though only a small fraction of all pairs is compared.
    """
    vectors = _build_title_vectors(spark, data_dir, "corpus", settings_dir)
    neighbors = similarity.find_nearest_documents(vectors, max_distance, top)
    return neighbors.withColumnRenamed("doc_id", "question_id")


def _build_title_vectors(
    spark: SparkSession, data_dir: str, scope_column: str, settings_dir: str | None
) -> DataFrame:
    """Build TF-IDF vectors fitted once on all titles; ``scope_column`` only limits comparisons."""
    titles = read_corpus(spark, data_dir, "title", "tag")
    _, vectors = fit_transform_tfidf(titles, read_rules(spark, data_dir, settings_dir))
    return vectors.withColumnRenamed(scope_column, "scope")
