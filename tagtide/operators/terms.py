"""Compute term counts, vocabularies and TF-IDF weights from text.

A documents DataFrame has a ``text`` column; its other columns are passed through. TF-IDF weighting
also requires a unique ``doc_id`` and a ``corpus``. Vocabularies are fitted per corpus, so a single
job can model one corpus or thousands.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.defaults import EXTRA_STOP_WORDS, MAX_DF, MIN_DF
from tagtide.execution import broadcast_if_small, materialize, release_materialized
from tagtide.functions.arrays import count_terms
from tagtide.functions.text import Analyzer, analyze
from tagtide.functions.vectors import l2_normalize
from tagtide.operators.ranking import add_group_row_number, top_per_group
from tagtide.operators.snapshots import SNAPSHOT_KEYS

# Corpus name used when all documents belong to a single corpus.
WHOLE_CORPUS = "all"


@dataclass(frozen=True)
class TermRules:
    """Settings for tokenization and vocabulary filtering.

    A vocabulary term must occur in at least ``min_df`` documents and in at most a ``max_df``
    fraction of all documents. ``synonyms`` is a lookup table of any size that maps a ``word`` to
    its ``canonical`` spelling.
    """

    stop_words: DataFrame
    extra_stop_words: Collection[str] = EXTRA_STOP_WORDS
    analyzer: Analyzer = analyze
    min_df: int = MIN_DF
    max_df: float = MAX_DF
    synonyms: DataFrame | None = None

    def without_stop_words(self, terms: DataFrame) -> DataFrame:
        filtered = terms.filter(~F.col("term").isin(list(self.extra_stop_words)))
        stop_words = broadcast_if_small(
            self.stop_words.select(F.col("word").alias("term"))
        )
        return filtered.join(stop_words, "term", "left_anti")

    def admits(self, doc_freq: Column, n_samples: Column) -> Column:
        return doc_freq.between(self.min_df, n_samples * self.max_df)


def select_corpus(
    df: DataFrame,
    id_col: str,
    text_col: str,
    *passthrough_cols: str,
    corpus: str | None = None
) -> DataFrame:
    """Project to the documents schema. Without a ``corpus`` column, all rows form one corpus."""
    corpus_name = F.col(corpus) if corpus else F.lit(WHOLE_CORPUS)
    return df.select(
        corpus_name.alias("corpus"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        *passthrough_cols,
    )


def build_term_bags(documents: DataFrame, rules: TermRules) -> DataFrame:
    """Replace ``text`` with a ``bag`` of token counts, which may still include stop words."""
    tokens = documents.withColumn("bag", rules.analyzer(F.col("text"))).drop("text")
    bags = tokens.withColumn("bag", count_terms(F.col("bag")))
    return bags if rules.synonyms is None else _merge_synonym_counts(bags, rules)


def term_counts(documents: DataFrame, rules: TermRules) -> DataFrame:
    """Return ``term`` and ``tf`` for each distinct term in each document, without a shuffle."""
    return rules.without_stop_words(_explode_bags(build_term_bags(documents, rules)))


def build_vocabulary(bags: DataFrame, rules: TermRules) -> DataFrame:
    """Return each corpus's terms within the document frequency bounds, with ``df`` and ``idf``."""
    doc_freq = F.col("df")
    n_samples = F.col("n_samples")
    return (
        rules.without_stop_words(_explode_bags(bags))
        .groupBy("corpus", "term")
        .agg(F.count("*").alias("df"))
        .join(
            broadcast_if_small(materialize(count_documents_by_corpus(bags))), "corpus"
        )
        .filter(rules.admits(doc_freq, n_samples))
        .select(
            "corpus",
            "term",
            "df",
            (F.log((n_samples + 1) / (doc_freq + 1)) + 1).alias("idf"),
        )
    )


def count_documents_by_corpus(documents: DataFrame) -> DataFrame:
    return documents.groupBy("corpus").agg(F.count("*").alias("n_samples"))


def index_terms(vocabulary: DataFrame) -> DataFrame:
    """Assign a zero-based ``term_index`` within each corpus, by descending document frequency."""
    indexed = add_group_row_number(
        vocabulary, ["corpus"], [F.desc("df"), "term"], "term_index"
    )
    return indexed.drop("group_size")


def tfidf(
    bags: DataFrame, rules: TermRules, vocabulary: DataFrame, term_col: str = "term"
) -> DataFrame:
    """Replace each ``bag`` with an L2-normalized sparse vector of sorted ``terms`` and ``weights``.

    ``term_col`` is the vocabulary column that identifies a term. Out-of-vocabulary terms are
    ignored, and documents with no vocabulary terms get empty arrays. Entries are sorted before
    summing, so identical bags produce bitwise-identical vectors.
    """
    passthrough_cols = [name for name in bags.columns if name != "bag"]
    entry = F.struct(
        F.col(term_col).alias("term"), (F.col("tf") * F.col("idf")).alias("weight")
    )
    return (
        rules.without_stop_words(_explode_bags(bags))
        .join(broadcast_if_small(vocabulary), ["corpus", "term"])
        .select(*passthrough_cols, entry.alias("cell"))
        .unionByName(bags.select(*passthrough_cols), allowMissingColumns=True)
        .groupBy(*passthrough_cols)
        .agg(F.sort_array(F.collect_list("cell")).alias("cells"))
        .select(
            *passthrough_cols,
            F.col("cells.term").alias("terms"),
            l2_normalize(F.col("cells.weight")).alias("weights"),
        )
    )


def fit_transform_tfidf(
    documents: DataFrame, rules: TermRules
) -> tuple[DataFrame, DataFrame]:
    """Fit an indexed vocabulary and return it with the ``tfidf`` vectors keyed by term index."""
    bags = materialize(build_term_bags(documents, rules))
    vocabulary = materialize(index_terms(build_vocabulary(bags, rules)))
    vectors = materialize(tfidf(bags, rules, vocabulary, "term_index"))
    release_materialized(bags)
    return vocabulary, vectors


def compute_term_weights(documents: DataFrame, rules: TermRules) -> DataFrame:
    """Return the TF-IDF matrix in long format, with ``term`` and ``weight`` per non-zero entry."""
    bags = materialize(build_term_bags(documents, rules))
    vectors = tfidf(bags, rules, materialize(build_vocabulary(bags, rules)))
    entries = F.inline(F.arrays_zip("terms", "weights")).alias("term", "weight")
    return vectors.select("*", entries).drop("terms", "weights")


def top_words_by_frequency(
    counts: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return each group's ``k`` most frequent words in ``term_counts``, with document counts."""
    totals = counts.groupBy(*group_cols, F.col("term").alias("word")).agg(
        F.sum("tf").alias("occurrences"), F.count("*").alias("documents")
    )
    ranked = top_per_group(totals, group_cols, [F.desc("occurrences"), "word"], k)
    return ranked.select(*group_cols, "rank", "word", "occurrences", "documents")


def top_terms_by_weight(
    documents: DataFrame, rules: TermRules, group_col: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` terms by mean TF-IDF weight, with the group's ``size``."""
    sizes = materialize(documents.groupBy(group_col).agg(F.count("*").alias("size")))
    means = (
        compute_term_weights(documents, rules)
        .groupBy(group_col, "term")
        .agg(F.sum("weight").alias("weight"))
        .join(broadcast_if_small(sizes), group_col)
        .withColumn("weight", F.col("weight") / F.col("size"))
    )
    # Round so that floating-point differences caused by summation order count as ties.
    ranked = top_per_group(means, [group_col], [F.round("weight", 9).desc(), "term"], k)
    return ranked.select(group_col, "rank", "term", "weight", "size")


def compute_snapshot_matrix_shapes(titles: DataFrame, rules: TermRules) -> DataFrame:
    """Compute each snapshot's document-term matrix shape from the output of ``get_daily_titles``.

    Titles repeat across daily snapshots, so each version is tokenized once and paired with the
    list of dates on which it appears.
    """
    versions = titles.groupBy("queried_tag", "question_id", "title").agg(
        F.sort_array(F.collect_list("snapshot_date")).alias("days")
    )
    bags = materialize(
        build_term_bags(versions.withColumn("text", F.col("title")), rules)
    )
    snapshot_date = F.explode("days").alias("snapshot_date")
    sizes = materialize(
        bags.select("*", snapshot_date)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count("*").alias("n_samples"),
            F.min("question_id").alias("first_question_id"),
            F.min_by("title", "question_id").alias("first_title"),
        )
    )
    mentions = rules.without_stop_words(_explode_bags(bags))
    vocabulary = materialize(
        mentions.groupBy("queried_tag", "term", "days")
        .agg(F.count("*").alias("df"))
        .select("*", snapshot_date)
        .groupBy(*SNAPSHOT_KEYS, "term")
        .agg(F.sum("df").alias("df"))
        .join(broadcast_if_small(sizes), SNAPSHOT_KEYS)
        .filter(rules.admits(F.col("df"), F.col("n_samples")))
        .groupBy("queried_tag", "term")
        .agg(F.collect_list("snapshot_date").alias("admitted_on"))
    )
    feature_counts = (
        vocabulary.withColumn("snapshot_date", F.explode("admitted_on"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.count("*").alias("n_features"))
    )
    nonempty_doc_counts = (
        mentions.join(broadcast_if_small(vocabulary), ["queried_tag", "term"])
        .withColumn(
            "snapshot_date", F.explode(F.array_intersect("days", "admitted_on"))
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.count_distinct("question_id").alias("covered"))
    )
    return (
        sizes.join(feature_counts, SNAPSHOT_KEYS, "left")
        .join(nonempty_doc_counts, SNAPSHOT_KEYS, "left")
        .fillna(0, ["n_features", "covered"])
        .select(
            *SNAPSHOT_KEYS,
            "n_samples",
            "n_features",
            (F.col("n_samples") - F.col("covered")).alias("empty_docs"),
            "first_question_id",
            "first_title",
        )
    )


def _merge_synonym_counts(bags: DataFrame, rules: TermRules) -> DataFrame:
    """Merge the counts of synonyms within each bag. The other columns must form a unique key."""
    passthrough_cols = [name for name in bags.columns if name != "bag"]
    synonyms = broadcast_if_small(
        rules.synonyms.select(F.col("word").alias("term"), "canonical")
    )
    return (
        rules.without_stop_words(_explode_bags(bags))
        .join(synonyms, "term", "left")
        .groupBy(*passthrough_cols, F.coalesce("canonical", "term").alias("term"))
        .agg(F.sum("tf").alias("tf"))
        .select(*passthrough_cols, F.struct("term", "tf").alias("entry"))
        .unionByName(bags.select(*passthrough_cols), allowMissingColumns=True)
        .groupBy(*passthrough_cols)
        .agg(F.collect_list("entry").alias("bag"))
    )


def _explode_bags(bags: DataFrame) -> DataFrame:
    # Use inline_outer: with inline, Spark infers a filter on the bag that re-tokenizes each text.
    return (
        bags.select("*", F.inline_outer("bag"))
        .filter(F.col("term").isNotNull())
        .drop("bag")
    )
