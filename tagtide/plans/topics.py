"""Topic modelling jobs for question text.

Single-tag jobs read the tag's snapshot for ``day`` (default: two days before the latest) and
cluster ``text_column``: the snapshot's titles, or any column of ``question_texts``. All fits take
the number of ``clusters``, the number of latent dimensions (``dims``) and a ``seed``. When given
a ``model_dir``, a job loads a previously saved model instead of fitting one.
``settings_dir`` points to saved text settings; a saved model needs those it was fitted with.
``max_passes`` caps the LSA and k-means iterations. A fit that reaches the cap is logged and
flagged in its ``topic_summary``.

A corpus with an empty vocabulary cannot be clustered. It is reported and yields no clusters.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import TOPIC_SNAPSHOT_AGE, TOPIC_TAG
from tagtide.execution import materialize, resolve_output_dir, run_concurrently
from tagtide.functions.dates import DAYS_PER_WEEK, days_before
from tagtide.functions.numbers import snap_to_zero
from tagtide.operators import terms, topics
from tagtide.operators.batches import union_batches
from tagtide.operators.history import get_daily_titles
from tagtide.operators.lsa import DIMS
from tagtide.operators.ranking import add_global_row_number
from tagtide.operators.snapshots import filter_by_snapshot_dates, filter_by_tags
from tagtide.operators.terms import TermRules
from tagtide.operators.topics import CLUSTERS, DOCUMENT, TopicFit, TopicModel
from tagtide.operators.trends import compute_question_view_gains
from tagtide.plans.exports import distinct_titles
from tagtide.plans.text import read_corpus, read_rules
from tagtide.schemas import QUESTION_TEXTS, QUESTIONS, TableSpec
from tagtide.sources.catalog import resolve_folder_path
from tagtide.sources.inputs import latest_stored_day, read_table
from tagtide.sources.models import load_model, save_model
from tagtide.sources.tables import store

logger = logging.getLogger(__name__)

# Clusters are numbered by size; the largest is a catch-all for documents that fit no other topic.
CATCH_ALL_CLUSTER = 0
MAX_CLUSTERS = 19
NEW_SINCE = datetime(2024, 1, 1, tzinfo=UTC)
# Subdirectory of a refined model that holds the initial model.
FIRST_FIT = "first_fit"

TOPIC_SUMMARY = TableSpec(
    "topic_summary",
    "status string, n_samples bigint, n_features bigint, dims int, explained_variance double, "
    "cluster_sizes array<bigint>, axes_converged boolean, clusters_converged boolean",
)
TOPIC_DESCRIPTIONS = TableSpec(
    "topic_descriptions",
    "cluster int, size bigint, terms array<string>, examples array<string>",
)


def cluster_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tag: str = TOPIC_TAG,
    day: date | None = None,
    text_column: str = "title",
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Cluster one tag's questions into topics, and save the model and a ``topic_summary``."""
    documents = _read_snapshot_corpus(spark, data_dir, tag, day, text_column)
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    fit = modeller.fit(documents, clusters)
    _save_model_and_summary(fit, resolve_output_dir(spark, output_dir))
    return _to_question_columns(
        topics.label_documents(documents, fit.members), text_column, "cluster"
    )


def describe_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tag: str = TOPIC_TAG,
    day: date | None = None,
    text_column: str = "title",
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Summarise each topic from ``cluster_topics`` by its size, top terms and example texts."""
    documents = _read_snapshot_corpus(spark, data_dir, tag, day, text_column)
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    model, assignments = modeller.fit_or_load(documents, clusters, model_dir)
    return topics.describe(model, topics.label_documents(documents, assignments)).drop(
        "corpus"
    )


def refine_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    drop: int = CATCH_ALL_CLUSTER,
    model_dir: str | None = None,
    tag: str = TOPIC_TAG,
    day: date | None = None,
    text_column: str = "title",
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Drop one topic from ``cluster_topics`` and refit from scratch with one fewer cluster.

    Dropped questions keep their ``first_cluster`` and have a null ``cluster``. The refined model is
    saved with its ``topic_descriptions``, and the initial model in the ``first_fit`` subdirectory.
    """
    documents = _read_snapshot_corpus(spark, data_dir, tag, day, text_column)
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    labelled = modeller.refine(
        documents, clusters, drop, resolve_output_dir(spark, output_dir), model_dir
    )
    return _to_question_columns(labelled, text_column, "first_cluster", "cluster")


def elbow_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    first_fit: bool = False,
    max_clusters: int = MAX_CLUSTERS,
    drop: int = CATCH_ALL_CLUSTER,
    model_dir: str | None = None,
    tag: str = TOPIC_TAG,
    day: date | None = None,
    text_column: str = "title",
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Return one tag's sum of squared errors (SSE) for each ``k``, to help choose a cluster count.

    The curve uses the questions retained by ``refine_clusters``, in an LSA space refitted on them.
    With ``first_fit``, it uses all questions.
    """
    documents = _read_snapshot_corpus(spark, data_dir, tag, day, text_column)
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    if not first_fit:
        _, assignments = modeller.fit_or_load(documents, clusters, model_dir)
        documents = _exclude_cluster(
            topics.label_documents(documents, assignments), drop
        )
    models = modeller.candidates(documents, range(1, max_clusters + 1)).models
    return models.select("k", snap_to_zero(F.col("sse")).alias("sse"))


def refined_elbow_curve(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    tag: str = TOPIC_TAG,
    day: date | None = None,
) -> DataFrame:
    """Return the SSE curve without the catch-all topic; see ``elbow_curve`` for more options."""
    return elbow_curve(spark, data_dir, model_dir=model_dir, tag=tag, day=day)


def topic_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tag: str = TOPIC_TAG,
    day: date | None = None,
    earlier_day: date | None = None,
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Compare one tag's refined topics with those of ``earlier_day`` (default: a week earlier).

    ``old_topic`` and ``new_topic`` are a question's clusters from ``refine_clusters``: -1 if it is
    unassigned, and null if it is missing from that snapshot. ``saved_topic`` is the topic that the
    saved earlier models predict for its later title. ``continues`` is the most common old topic
    within its new topic. The models are saved in the ``earlier`` and ``later`` subdirectories.
    """
    output_path = resolve_folder_path(spark, resolve_output_dir(spark, output_dir))
    day = day or _default_day(spark, data_dir)
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )

    def refine_snapshot(
        subdir: str, snapshot_day: date | None
    ) -> tuple[DataFrame, DataFrame]:
        documents = _read_corpus_for_day(spark, data_dir, tag, snapshot_day, "title")
        return documents, modeller.refine(
            documents, clusters, CATCH_ALL_CLUSTER, f"{output_path}/{subdir}"
        )

    (_, old_topics), (documents, new_topics) = run_concurrently(
        spark,
        partial(
            refine_snapshot, "earlier", earlier_day or days_before(day, DAYS_PER_WEEK)
        ),
        partial(refine_snapshot, "later", day),
    )
    initial_model, refined_model = (
        load_model(spark, f"{output_path}/earlier/{subdir}")
        for subdir in (FIRST_FIT, "")
    )
    predicted_topics = topics.assign_refined(
        documents, modeller.rules, initial_model, refined_model, CATCH_ALL_CLUSTER
    )
    drift = topics.compare_topics(old_topics, new_topics, predicted_topics).drop(
        "corpus"
    )
    return drift.withColumnRenamed("doc_id", "question_id")


def choose_cluster_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_clusters: int = MAX_CLUSTERS,
    tag: str = TOPIC_TAG,
    day: date | None = None,
    text_column: str = "title",
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Cluster one tag's questions, selecting ``k`` with the elbow method.

    Saves the selected model and a ``topic_summary``, as ``cluster_topics`` does.
    """
    documents = _read_snapshot_corpus(spark, data_dir, tag, day, text_column)
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    candidates = modeller.candidates(documents, range(1, max_clusters + 1))
    best_model = materialize(candidates.at_elbow())
    fit = candidates.settle_on(best_model)
    _save_model_and_summary(fit, resolve_output_dir(spark, output_dir))
    assignments = fit.members.join(best_model.select("corpus", "k"), "corpus")
    return _to_question_columns(
        topics.label_documents(documents, assignments), text_column, "cluster", "k"
    )


def cluster_word_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 25,
    only: int | None = None,
    model_dir: str | None = None,
    tag: str = TOPIC_TAG,
    day: date | None = None,
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Return the most frequent words in question bodies for each topic from ``cluster_topics``.

    The catch-all topic is excluded unless it is selected with ``only``.
    """
    titles = _read_snapshot_corpus(spark, data_dir, tag, day, "title")
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    _, assignments = modeller.fit_or_load(titles, clusters, model_dir)
    if only is None:
        assignments = topics.filter_cluster(assignments, CATCH_ALL_CLUSTER, keep=False)
    else:
        assignments = topics.filter_cluster(assignments, only, keep=True)
    bodies = topics.label_documents(read_corpus(spark, data_dir, "body"), assignments)
    top_words = terms.top_words_by_frequency(
        terms.term_counts(bodies, modeller.rules), ["cluster"], top
    )
    return top_words.drop("documents")


def cluster_exported_titles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Cluster the distinct titles in the CSV exports into topics across all tags.

    The model is saved with its ``topic_descriptions``.
    """
    target_dir = resolve_output_dir(spark, output_dir)
    # Several titles can share an ID, so assign sequential surrogate keys in ID order.
    titles = distinct_titles(spark, data_dir, target_dir).withColumnRenamed(
        "doc_id", "listed_id"
    )
    numbered_titles = add_global_row_number(titles, ["listed_id", "title"], "serial")
    documents = terms.select_corpus(numbered_titles, "serial", "title", "listed_id")
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    fit = modeller.fit(documents, clusters)
    _save_model_and_descriptions(fit, documents, target_dir)
    return topics.label_documents(documents, fit.members).select(
        F.col("text").alias("title"), F.col("listed_id").alias("doc_id"), "cluster"
    )


def cluster_bodies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Cluster all question bodies into topics, and save the model and a ``topic_summary``."""
    bodies = read_corpus(spark, data_dir, "body")
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    fit = modeller.fit(bodies, clusters)
    _save_model_and_summary(fit, resolve_output_dir(spark, output_dir))
    return _join_question_texts(spark, data_dir, fit.members).select(
        "question_id", "tag", "cluster"
    )


def topics_per_tag(
    spark: SparkSession,
    data_dir: str,
    *,
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Fit a separate topic model on each tag's titles, sharing the same passes over the data.

    Large tags are split across tasks and small tags share tasks, so skew causes no stragglers.
    """
    titles = read_corpus(spark, data_dir, "title", corpus="tag")
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    fit = modeller.fit(titles, clusters)
    return (
        titles.join(fit.space.matrix.shapes, "corpus")
        .join(fit.members, DOCUMENT, "left")
        .select("doc_id", "corpus", "n_features", "cluster")
        .toDF("question_id", "tag", "n_features", "cluster")
    )


def assign_new_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    new_since: datetime = NEW_SINCE,
    model_dir: str | None = None,
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Fit and save a model on older titles, then reload it to assign topics to newer ones.

    If ``model_dir`` is given, fitting is skipped and only the new questions are returned.
    """
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    is_new = F.col("created_at") >= F.lit(new_since)
    titles = read_corpus(spark, data_dir, "title", "created_at")
    old_titles, new_titles = (
        titles.filter(condition).drop("created_at") for condition in (~is_new, is_new)
    )
    training_assignments = []
    if model_dir is None:
        model_dir = resolve_output_dir(spark, output_dir)
        fit = modeller.fit(old_titles, clusters)
        save_model(fit.model, model_dir)
        training_assignments.append(fit.members)
    new_assignments = topics.assign_topics(
        new_titles, modeller.rules, load_model(spark, model_dir)
    )
    assignments = union_batches(*training_assignments, new_assignments)
    return _join_question_texts(spark, data_dir, assignments).select(
        "question_id", is_new.alias("is_new"), "cluster"
    )


def topic_view_delta(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    clusters: int = CLUSTERS,
    dims: int = DIMS,
    seed: int = 0,
    max_passes: int | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Compute the signed daily change in views for each topic from ``cluster_bodies``."""
    bodies = read_corpus(spark, data_dir, "body")
    modeller = _TopicModeller(
        read_rules(spark, data_dir, settings_dir), dims, seed, max_passes
    )
    _, assignments = modeller.fit_or_load(bodies, clusters, model_dir)
    return (
        compute_question_view_gains(read_table(spark, data_dir, QUESTIONS), 1)
        .join(assignments.withColumnRenamed("doc_id", "question_id"), "question_id")
        .groupBy("cluster", "date")
        .agg(F.count("*").alias("questions"), F.sum("gain").alias("view_change"))
    )


@dataclass(frozen=True)
class _TopicModeller:
    """Fits topic models using settings shared across one job."""

    rules: TermRules
    dims: int
    seed: int
    max_passes: int | None

    def candidates(
        self, documents: DataFrame, k_values: Sequence[int]
    ) -> topics.Candidates:
        options = self.dims, self.seed, self.max_passes
        return topics.Candidates.fit(documents, self.rules, k_values, *options)

    def fit(self, documents: DataFrame, clusters: int) -> TopicFit:
        options = self.dims, self.seed, self.max_passes
        return topics.fit_topics(documents, self.rules, clusters, *options)

    def fit_or_load(
        self, documents: DataFrame, clusters: int, model_dir: str | None
    ) -> tuple[TopicModel, DataFrame]:
        """Fit or load a model, and return it with each document's cluster assignment."""
        if model_dir is None:
            fit = self.fit(documents, clusters)
            return fit.model, fit.members
        model = load_model(documents.sparkSession, model_dir)
        return model, materialize(topics.assign_topics(documents, self.rules, model))

    def refine(
        self,
        documents: DataFrame,
        clusters: int,
        drop: int,
        output_dir: str,
        model_dir: str | None = None,
    ) -> DataFrame:
        """Refit without ``drop``, save both models and label documents with both clusters."""
        spark = documents.sparkSession
        initial_model, assignments = self.fit_or_load(documents, clusters, model_dir)
        labelled = topics.label_documents(documents, assignments)
        remaining_docs = _exclude_cluster(labelled, drop)
        refined_fit, _ = run_concurrently(
            spark,
            partial(self.fit, remaining_docs, clusters - 1),
            partial(
                save_model,
                initial_model,
                f"{resolve_folder_path(spark, output_dir)}/{FIRST_FIT}",
            ),
        )
        _save_model_and_descriptions(refined_fit, remaining_docs, output_dir)
        initial_labels = labelled.withColumnRenamed("cluster", "first_cluster")
        return initial_labels.join(refined_fit.members, DOCUMENT, "left")


def _exclude_cluster(labelled: DataFrame, drop: int) -> DataFrame:
    return topics.filter_cluster(labelled, drop, keep=False).drop("cluster")


def _default_day(spark: SparkSession, data_dir: str) -> date | None:
    return days_before(
        latest_stored_day(spark, data_dir, QUESTIONS), TOPIC_SNAPSHOT_AGE
    )


def _read_snapshot_corpus(
    spark: SparkSession, data_dir: str, tag: str, day: date | None, text_column: str
) -> DataFrame:
    return _read_corpus_for_day(
        spark, data_dir, tag, day or _default_day(spark, data_dir), text_column
    )


def _read_corpus_for_day(
    spark: SparkSession, data_dir: str, tag: str, day: date | None, text_column: str
) -> DataFrame:
    questions = read_table(spark, data_dir, QUESTIONS)
    snapshot = get_daily_titles(
        filter_by_tags(filter_by_snapshot_dates(questions, day), [tag])
    )
    if text_column != "title":
        texts = read_table(spark, data_dir, QUESTION_TEXTS).select(
            "question_id", text_column
        )
        snapshot = snapshot.join(texts, "question_id", "left")
    return materialize(terms.select_corpus(snapshot, "question_id", text_column))


def _save_model_and_summary(fit: TopicFit, output_dir: str) -> None:
    """Save a single-corpus model, and write and log its summary."""
    status = (
        F.when(F.col("n_samples") == 0, "empty corpus")
        .when(F.col("n_features") == 0, "empty vocabulary")
        .otherwise("fitted")
    )
    metrics = topics.summarize(fit).drop("corpus")
    summary = (
        metrics.agg(*(F.first(name).alias(name) for name in metrics.columns))
        .fillna(0, ["n_samples", "n_features"])
        .withColumn("status", status)
    )
    saved_summary, _ = run_concurrently(
        fit.members.sparkSession,
        partial(store, summary, output_dir, TOPIC_SUMMARY),
        partial(save_model, fit.model, output_dir),
    )
    logger.info("Topic model in %s: %s", output_dir, saved_summary.first().asDict())


def _save_model_and_descriptions(
    fit: TopicFit, documents: DataFrame, output_dir: str
) -> None:
    descriptions = topics.describe(
        fit.model, topics.label_documents(documents, fit.members)
    )
    run_concurrently(
        documents.sparkSession,
        partial(store, descriptions, output_dir, TOPIC_DESCRIPTIONS),
        partial(save_model, fit.model, output_dir),
    )


def _to_question_columns(
    documents: DataFrame, text_column: str, *extra_cols: str
) -> DataFrame:
    return documents.select("doc_id", "text", *extra_cols).toDF(
        "question_id", text_column, *extra_cols
    )


def _join_question_texts(
    spark: SparkSession, data_dir: str, assignments: DataFrame
) -> DataFrame:
    texts = read_table(spark, data_dir, QUESTION_TEXTS)
    return texts.join(
        assignments.withColumnRenamed("doc_id", "question_id"), "question_id"
    )
