"""Jobs that clean and tokenize question text and compute term counts and weights.

Here and in the similarity and topic jobs, ``settings_dir`` points to saved document frequency
bounds, extra stop words and synonyms, written by ``learn_synonyms`` or ``save_text_settings``.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.defaults import EXTRA_STOP_WORDS, MAX_DF, MIN_DF, SYNONYMS
from tagtide.execution import materialize, resolve_output_dir, release_materialized
from tagtide.functions import text
from tagtide.functions.dates import DAYS_PER_WEEK, days_before, utc_date
from tagtide.functions.numbers import sum_or_zero
from tagtide.operators import terms
from tagtide.operators.history import get_daily_titles
from tagtide.operators.ranking import add_global_row_number
from tagtide.operators.snapshots import filter_by_snapshot_dates
from tagtide.operators.synonyms import merge_spellings
from tagtide.operators.terms import TermRules
from tagtide.operators.trends import compute_question_view_gains
from tagtide.schemas import QUESTION_TEXTS, QUESTIONS, STOP_WORDS
from tagtide.sources.inputs import latest_stored_day, read_spread, read_table
from tagtide.sources.text_settings import load_rules, save_text_settings


def strip_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the HTML body of every question to plain text."""
    texts = read_spread(spark, data_dir, QUESTION_TEXTS)
    return texts.select(
        "question_id", text.strip_html(F.col("body")).alias("plain_text")
    )


def analyze_text(
    spark: SparkSession,
    data_dir: str,
    *,
    synonyms: Mapping[str, str] = SYNONYMS,
    tokenizer: text.Analyzer = text.tokenize,
    stop_words: Sequence[str] = (),
) -> DataFrame:
    """Split titles and bodies into filtered, normalized tokens, preserving order and duplicates."""

    def tokenize_column(column: str) -> Column:
        tokens = text.analyze(F.col(column), synonyms=synonyms, tokenizer=tokenizer)
        return text.remove_stop_words(tokens, stop_words).alias(f"{column}_tokens")

    texts = read_spread(spark, data_dir, QUESTION_TEXTS)
    return texts.select(
        "question_id", tokenize_column("title"), tokenize_column("body")
    )


def term_counts(
    spark: SparkSession, data_dir: str, *, settings_dir: str | None = None
) -> DataFrame:
    """Build the sparse table of raw term counts over all question bodies."""
    rules = read_rules(spark, data_dir, settings_dir)
    counts = terms.term_counts(read_corpus(spark, data_dir, "body"), rules)
    return counts.select(F.col("doc_id").alias("question_id"), "term", "tf")


def title_vocabulary(
    spark: SparkSession, data_dir: str, *, settings_dir: str | None = None
) -> DataFrame:
    """Select the title terms within the document frequency bounds, indexed in code point order."""
    rules = read_rules(spark, data_dir, settings_dir)
    term_bags = terms.build_term_bags(read_corpus(spark, data_dir, "title"), rules)
    vocabulary = add_global_row_number(
        terms.build_vocabulary(materialize(term_bags), rules), ["term"], "term_index"
    )
    return vocabulary.select("term", "term_index", "df", "idf")


def corpus_shapes(
    spark: SparkSession, data_dir: str, *, settings_dir: str | None = None
) -> DataFrame:
    """Report document-term matrix shapes per tag and day, to see which support topic modeling."""
    titles = get_daily_titles(read_table(spark, data_dir, QUESTIONS))
    return terms.compute_snapshot_matrix_shapes(
        titles, read_rules(spark, data_dir, settings_dir)
    )


def tfidf_weights(
    spark: SparkSession, data_dir: str, *, settings_dir: str | None = None
) -> DataFrame:
    """Build the sparse TF-IDF matrix of all titles, L2-normalized per title."""
    rules = read_rules(spark, data_dir, settings_dir)
    weights = terms.compute_term_weights(read_corpus(spark, data_dir, "title"), rules)
    return weights.select(F.col("doc_id").alias("question_id"), "term", "weight")


def tag_word_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 25,
    settings_dir: str | None = None,
) -> DataFrame:
    """List the most frequent words in question bodies for each tag."""
    bodies = read_corpus(spark, data_dir, "body", "tag")
    counts = terms.term_counts(bodies, read_rules(spark, data_dir, settings_dir))
    return terms.top_words_by_frequency(counts, ["tag"], top).withColumnRenamed(
        "documents", "questions"
    )


def describe_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    top: int = 10,
    settings_dir: str | None = None,
) -> DataFrame:
    """Return the highest-weighted terms in the TF-IDF centroid of each tag's titles."""
    titles = read_corpus(spark, data_dir, "title", "tag")
    return terms.top_terms_by_weight(
        titles, read_rules(spark, data_dir, settings_dir), "tag", top
    )


def term_view_gains(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    settings_dir: str | None = None,
) -> DataFrame:
    """Aggregate view gains by title term for the week ending on ``day`` (default: the latest)."""
    questions = read_table(spark, data_dir, QUESTIONS)
    day = day or latest_stored_day(spark, data_dir, QUESTIONS)
    gains = compute_question_view_gains(
        filter_by_snapshot_dates(questions, days_before(day, DAYS_PER_WEEK), day),
        DAYS_PER_WEEK,
    )
    titles = read_corpus(spark, data_dir, "title").join(
        gains.select(F.col("question_id").alias("doc_id"), "gain"), "doc_id"
    )
    return (
        terms.term_counts(titles, read_rules(spark, data_dir, settings_dir))
        .groupBy("term")
        .agg(F.count("*").alias("questions"), F.sum("gain").alias("view_gain"))
        .withColumn("mean_gain", F.col("view_gain") / F.col("questions"))
    )


def error_code_report(
    spark: SparkSession, data_dir: str, *, day: date | None = None
) -> DataFrame:
    """Report the error codes mentioned in questions, with those questions' views as of ``day``."""
    questions = read_table(spark, data_dir, QUESTIONS)
    views = (
        filter_by_snapshot_dates(
            questions, day or latest_stored_day(spark, data_dir, QUESTIONS)
        )
        .groupBy("question_id")
        .agg(F.max("view_count").alias("views"))
    )
    error_codes = F.array_union(
        text.extract_error_codes(F.col("title")),
        text.extract_error_codes(F.col("body")),
    )
    return (
        read_spread(spark, data_dir, QUESTION_TEXTS)
        .select(
            "question_id",
            "tag",
            "created_at",
            F.explode(error_codes).alias("error_code"),
        )
        .join(views, "question_id", "left")
        .groupBy("error_code")
        .agg(
            F.count("*").alias("questions"),
            F.count_distinct("tag").alias("tags"),
            utc_date(F.min("created_at")).alias("first_asked"),
            sum_or_zero("views").alias("views"),
        )
    )


def learn_synonyms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_df: int = MIN_DF,
    max_df: float = MAX_DF,
    extra_stop_words: Sequence[str] = EXTRA_STOP_WORDS,
) -> DataFrame:
    """Detect spelling variants of the same word and save them as synonyms in the text settings.

    Returns every word in the titles and bodies with its canonical spelling, its document frequency,
    the merged document frequency of its variants, and whether that qualifies it for the vocabulary.
    """
    rules = TermRules(
        read_table(spark, data_dir, STOP_WORDS),
        extra_stop_words,
        min_df=min_df,
        max_df=max_df,
    )
    tokens = (text.analyze(F.col(column), synonyms={}) for column in ("title", "body"))
    doc_terms = read_spread(spark, data_dir, QUESTION_TEXTS).select(
        F.col("question_id").alias("doc_id"),
        F.explode(F.array_union(*tokens)).alias("term"),
    )
    doc_terms = materialize(
        rules.without_stop_words(doc_terms).withColumnRenamed("term", "word")
    )
    words = materialize(merge_spellings(doc_terms))
    release_materialized(doc_terms)
    save_text_settings(
        spark,
        resolve_output_dir(spark, output_dir),
        min_df=min_df,
        max_df=max_df,
        extra_stop_words=extra_stop_words,
        synonyms=words.filter(F.col("word") != F.col("canonical")),
    )
    question_count = F.lit(read_table(spark, data_dir, QUESTION_TEXTS).count())
    return words.withColumn(
        "in_vocabulary", rules.admits(F.col("merged_df"), question_count)
    )


def read_rules(
    spark: SparkSession, data_dir: str, settings_dir: str | None = None
) -> TermRules:
    stop_words = read_table(spark, data_dir, STOP_WORDS)
    return (
        TermRules(stop_words)
        if settings_dir is None
        else load_rules(stop_words, settings_dir)
    )


def read_corpus(
    spark: SparkSession,
    data_dir: str,
    text_column: str,
    *extra_columns: str,
    corpus: str | None = None,
) -> DataFrame:
    """Read the titles or bodies of all questions as a document corpus."""
    texts = read_spread(spark, data_dir, QUESTION_TEXTS)
    return terms.select_corpus(
        texts, "question_id", text_column, *extra_columns, corpus=corpus
    )
