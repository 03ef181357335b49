"""Detect license statements in documents by fuzzy matching against templates.

A statement may be a sentence, a line, a paragraph or the whole text. Each passage is normalized for
case, punctuation and spelling, reduced to a set of word bigrams, and scored against the templates
with the Dice coefficient 2|A ∩ B| / (|A| + |B|). A score of ``t`` requires the set sizes to be
within a factor of (2 - t) / t, so passages are only compared with templates of a compatible size.
The join key is a power-of-two size bucket, so a template of any length adds only a few join rows.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.functions.arrays import bind_once
from tagtide.llm.license_templates import default_templates
from tagtide.llm.tables import (
    DOCUMENT_KEYS,
    select_with_document_keys,
    null_safe_lookup_join,
)
from tagtide.llm.words import normalized_words, shingles

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
}

# Sentence, line and paragraph delimiters. A line without letters or digits counts as blank.
_PASSAGE_SPLIT_PATTERNS = (r"(?<=[.!?])\s+", r"\n", r"\n[^\p{L}\p{N}\n]*+\n")
_TOLERANCE = 1e-9


def scan_licenses(
    documents: DataFrame, templates: DataFrame | None = None, min_dice: float = 0.8
) -> DataFrame:
    """Find the licenses stated in ``documents`` (doc_id, text).

    Returns one row per input row, including duplicates and null ids: doc_id, text_hash,
    ``licenses`` (all detected licenses, sorted), and the ``license``, ``dice`` and ``passage`` of
    the best match, or nulls if there is none. Each passage is assigned only its best-matching
    license, with ties broken by lowest id. Texts are not truncated, and null or empty texts never
    match. Empty input returns no rows. ``templates`` (license, text) overrides the built-in
    templates; those with a null id or fewer than two words never match. Extra columns are ignored,
    regardless of their names.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("The least Dice coefficient must lie in (0, 1].")
    raw_templates = (
        built_in_templates(documents.sparkSession) if templates is None else templates
    )
    template_table = materialize(_build_template_table(raw_templates, min_dice))
    matches = _score_passages(documents, template_table).filter(
        F.col("dice") >= min_dice - _TOLERANCE
    )
    best_match = F.min(
        F.struct((-F.col("dice")).alias("order"), "license", "dice", "passage")
    )
    findings = (
        matches.groupBy(*DOCUMENT_KEYS, "passage_no")
        .agg(best_match.alias("match"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.collect_set("match.license").alias("found"), F.min("match").alias("best")
        )
    )
    return null_safe_lookup_join(
        select_with_document_keys(documents),
        materialize(findings),
        *DOCUMENT_KEYS,
        how="left",
    ).select(
        *DOCUMENT_KEYS,
        F.coalesce(F.sort_array("found"), F.array()).alias("licenses"),
        "best.license",
        "best.dice",
        "best.passage",
    )


def built_in_templates(spark: SparkSession) -> DataFrame:
    """Return the ``license`` and ``text`` of common notices, headers and grant clauses."""
    template_array = F.from_json(
        F.lit(json.dumps(default_templates())), "array<array<string>>"
    )
    pairs = spark.range(1, numPartitions=1).select(
        F.explode(template_array).alias("pair")
    )
    return pairs.select(
        F.col("pair")[0].alias("license"), F.col("pair")[1].alias("text")
    )


def read_templates(spark: SparkSession, templates_dir: str) -> DataFrame:
    """Read one template per ``<license>.txt`` file in a directory (the SPDX license list layout)."""
    files = spark.read.text(templates_dir, wholetext=True, pathGlobFilter="*.txt")
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def word_bigrams(text: Column) -> Column:
    """Return the normalized word bigrams, preserving order and duplicates."""

    def normalize_spelling(word: Column) -> Column:
        return F.coalesce(
            *(F.when(word == old, new) for old, new in SPELLING_VARIANTS.items()), word
        )

    return bind_once(
        F.transform(normalized_words(text), normalize_spelling),
        lambda tokens: shingles(tokens, 2),
    )


def _build_template_table(templates: DataFrame, min_dice: float) -> DataFrame:
    """Compute each template's bigrams and the minimum and maximum size of a matching set.

    Returns one row per template and ``size_class`` that overlaps these bounds.
    """
    template_bigrams = templates.filter(F.isnotnull("license")).select(
        "license", F.array_distinct(word_bigrams(F.col("text"))).alias("wording")
    )
    ratio = min_dice / (2 - min_dice)
    size = F.size("wording")
    bounds = {
        "least": F.ceil(size * ratio - _TOLERANCE),
        "most": F.floor(size / ratio + _TOLERANCE),
    }
    buckets = F.sequence(_size_bucket("least"), _size_bucket("most"))
    return (
        template_bigrams.filter(size > 0)
        .withColumns(bounds)
        .withColumn("size_class", F.explode(buckets))
    )


def _size_bucket(size_col: str) -> Column:
    return F.length(F.bin(size_col))


def _score_passages(documents: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute the Dice coefficient for each candidate (passage, template) pair."""
    prefilter_bigrams = _select_prefilter_bigrams(templates)

    def passes_prefilter(text_col: str) -> Column:
        return F.exists(
            word_bigrams(F.col(text_col)), lambda bigram: bigram.isin(prefilter_bigrams)
        )

    segments = F.concat(
        F.array("text"),
        *(F.split("text", pattern) for pattern in _PASSAGE_SPLIT_PATTERNS),
    )
    exploded_segments = F.posexplode(
        F.when(passes_prefilter("text"), F.array_distinct(segments))
    )
    passages = (
        select_with_document_keys(documents, "text")
        .select(*DOCUMENT_KEYS, exploded_segments.alias("passage_no", "passage"))
        .filter(passes_prefilter("passage"))
        .withColumn("bigrams", F.array_distinct(word_bigrams(F.col("passage"))))
        .withColumn("size", F.size("bigrams"))
        .withColumn("size_class", _size_bucket("size"))
    )
    in_size_range = F.col("size").between(F.col("least"), F.col("most"))
    pairs = passages.join(broadcast_if_small(templates), "size_class").filter(
        in_size_range
    )
    n_shared = F.size(F.array_intersect("bigrams", "wording"))
    return pairs.withColumn("dice", 2 * n_shared / (F.col("size") + F.size("wording")))


def _select_prefilter_bigrams(templates: DataFrame) -> list[str]:
    """Select bigrams for a prefilter, so that most texts are scanned only once.

    A match shares at least ``least`` bigrams with its template, so it must contain one of any
    ``size - least + 1`` of them. The longest are chosen because they are rarest in ordinary prose.
    """
    by_length = F.transform(
        "wording", lambda bigram: F.struct(-F.length(bigram), bigram.alias("bigram"))
    )
    prefix_length = (F.size("wording") - F.col("least") + 1).cast("int")
    longest_bigrams = F.slice(F.sort_array(by_length)["bigram"], 1, prefix_length)
    return sorted(
        {bigram for (bigram,) in templates.select(F.explode(longest_bigrams)).collect()}
    )
