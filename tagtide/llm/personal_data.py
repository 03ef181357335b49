"""PII detection by bootstrapping context patterns (Agichtein and Gravano, 2000).

Seeds come from format-based detectors, a few context cues and any caller-supplied values. The
words around each mention form patterns such as "reach me _". Patterns and the distinct values they
co-occur with form a bipartite graph over which confidence is propagated: a pattern is scored by the
values it matches, and a value takes the score of its best pattern. Values matched by trusted
patterns are labelled as PII wherever they occur and support further patterns in the next
iteration. Joins are salted to handle skew from very frequent patterns and values.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize, release_materialized
from tagtide.llm.mentions import (
    DETECTORS,
    IDENTIFIER_DETECTOR,
    Detector,
    exclude_overlapping,
    find_mentions,
)
from tagtide.llm.tables import DOCUMENT_KEYS, select_with_document_keys
from tagtide.operators.joins import salted_join

logger = logging.getLogger(__name__)

# Context patterns that indicate kinds of identifier with no fixed format.
CONTEXT_CUES = {
    "account number _": "account",
    "iban _": "account",
    "passport _": "id_number",
    "passport number _": "id_number",
    "security number _": "id_number",
    "ssn _": "id_number",
    "tax id _": "id_number",
    "api key _": "credential",
    "password _": "credential",
    "token _": "credential",
}

# Use decimals so that confidence sums do not depend on row order.
_CONFIDENCE_TYPE = "decimal(7, 6)"


@dataclass(frozen=True)
class Findings:
    """Results of PII detection.

    ``documents``: doc_id, text_hash and ``spans``, an array of kind, start, end, confidence and
    ``learned`` (not found by a detector), sorted by start and then by detector order.
    ``patterns``: the trusted patterns, with their kind, confidence and support.
    ``values``: the learned (non-seed) identifiers, with their kind and confidence.
    """

    documents: DataFrame
    patterns: DataFrame
    values: DataFrame


def find_personal_data(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    min_confidence: float = 0.7,
    min_support: int = 5,
    hops: int = 3,
    cues: Mapping[str, str] = CONTEXT_CUES,
    seed_values: DataFrame | None = None,
) -> Findings:
    """Find PII spans in ``documents`` (doc_id, text).

    A pattern is trusted if it matches at least ``min_support`` known values of one kind and their
    total confidence, divided by the pattern's value count plus one, is at least ``min_confidence``.
    ``hops`` limits a value's distance from a seed to prevent semantic drift. Ties between kinds go
    to the name that sorts last. ``seed_values`` (kind, value) supplies extra seeds, and may
    introduce a few kinds that have no detector.

    Detector spans are always kept and may overlap each other; learned spans never overlap another
    span. Values count once per pattern, so duplicate texts and rows add no support. Returns one row
    per input row, including rows with null ids. Texts are not truncated, and null or empty texts
    have no spans. Empty input produces no rows. Extra columns are ignored, regardless of name.
    """
    if hops < 1:
        raise ValueError("At least one hop is needed.")
    text = F.coalesce("text", F.lit(""))
    seeds = F.concat(*(find_mentions(text, detector) for detector in detectors))
    doc_mentions = materialize(
        select_with_document_keys(
            documents,
            seeds.alias("seeds"),
            find_mentions(text, IDENTIFIER_DETECTOR).alias("candidates"),
        )
        .withColumn(
            "candidates", exclude_overlapping(F.col("candidates"), F.col("seeds"))
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    edges = materialize(_build_pattern_value_edges(doc_mentions))
    extra_seeds = materialize(_build_extra_seeds(edges, cues, seed_values))
    extra_kinds = extra_seeds.agg(F.sort_array(F.collect_set("kind"))).first()[0]
    kinds = list(
        dict.fromkeys([*(detector.kind for detector in detectors), *extra_kinds])
    )
    seeded = salted_join(edges, extra_seeds, "value", how="left").select(
        "pattern", "value", F.coalesce("seed_kind", "kind").alias("seed_kind")
    )
    patterns, values = _bootstrap(
        materialize(seeded), kinds, min_confidence, min_support, hops
    )
    release_materialized(edges)
    return Findings(
        _build_spans(doc_mentions, values.unionByName(extra_seeds), kinds),
        patterns,
        values,
    )


def _build_extra_seeds(
    edges: DataFrame, cues: Mapping[str, str], seed_values: DataFrame | None
) -> DataFrame:
    """Return seeds (value, kind, confidence) from context cues and caller-supplied values."""
    cue_to_kind = F.create_map(*map(F.lit, chain(*cues.items()))).cast(
        "map<string, string>"
    )
    cue_seeds = edges.select("value", cue_to_kind[F.col("pattern")].alias("kind"))
    seeds = (
        cue_seeds
        if seed_values is None
        else cue_seeds.union(seed_values.select("value", "kind"))
    )
    return (
        seeds.dropna()
        .groupBy("value")
        .agg(F.max("kind").alias("kind"), _full_confidence())
    )


def _full_confidence() -> Column:
    return F.lit(1).cast(_CONFIDENCE_TYPE).alias("confidence")


def _build_pattern_value_edges(doc_mentions: DataFrame) -> DataFrame:
    """Return the distinct co-occurring (pattern, value) pairs, with their ``seed_kind`` if any."""

    def extract_words(column: str) -> Column:
        return F.regexp_extract_all(F.lower(column), F.lit(r"\p{L}+"), 0)

    mentions = doc_mentions.select(F.inline(F.concat("seeds", "candidates")))
    tokenized = mentions.withColumns(
        {"before": F.reverse(extract_words("before")), "after": extract_words("after")}
    )
    near_left, far_left, near_right, far_right = (
        F.get(side, index) for side in ("before", "after") for index in (0, 1)
    )
    patterns = F.array(
        F.concat(near_left, F.lit(" _")),
        F.concat(far_left, F.lit(" "), near_left, F.lit(" _")),
        F.concat(near_left, F.lit(" _ "), near_right),
        F.concat(F.lit("_ "), near_right, F.lit(" "), far_right),
    )
    edges = tokenized.select(
        F.explode(F.array_compact(patterns)).alias("pattern"), "value", "kind"
    )
    return edges.groupBy("pattern", "value").agg(F.min("kind").alias("seed_kind"))


def _bootstrap(
    edges: DataFrame,
    kinds: Sequence[str],
    min_confidence: float,
    min_support: int,
    hops: int,
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and values until no value is added or ``hops`` is reached."""
    is_seed = F.col("seed_kind").isNotNull()
    unlabelled = edges.filter(~is_seed).drop("seed_kind")
    seeded = edges.select(
        "pattern", "value", F.col("seed_kind").alias("kind"), _full_confidence()
    )
    is_trusted = (F.col("confidence") >= min_confidence) & (
        F.col("support") >= min_support
    )
    scored_edges, n_learned, stale_dfs = seeded, 0, ()
    for hop in range(1, hops + 1):
        patterns = materialize(_score_patterns(scored_edges, kinds).filter(is_trusted))
        matched = salted_join(unlabelled, patterns, "pattern")
        best = matched.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        values = materialize(best.select("value", "best.kind", "best.confidence"))
        release_materialized(*stale_dfs)
        prev_n_learned = n_learned
        n_learned = values.count()
        stale_dfs = (patterns, values)
        logger.info(
            "After hop %d, %d identifiers are known from their contexts", hop, n_learned
        )
        if n_learned == prev_n_learned:
            break
        learned = salted_join(unlabelled, values, "value", how="left")
        scored_edges = seeded.filter(F.col("kind").isNotNull()).unionByName(learned)
    release_materialized(edges)
    return patterns, values


def _score_patterns(scored_edges: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each pattern's most likely kind. The +1 in the denominator penalizes rare patterns."""

    def score_kind(kind: str) -> Column:
        is_kind = F.col("kind") == kind
        total = F.sum(F.when(is_kind, F.col("confidence")).otherwise(0))
        return F.struct(
            (total / (F.count("*") + 1)).cast(_CONFIDENCE_TYPE).alias("confidence"),
            F.count_if(is_kind).alias("support"),
            F.lit(kind).alias("kind"),
        )

    best = scored_edges.groupBy("pattern").agg(
        F.array_max(F.array(*map(score_kind, kinds))).alias("best")
    )
    return best.select("pattern", "best.kind", "best.confidence", "best.support")


def _build_spans(
    doc_mentions: DataFrame, values: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    def to_span(mention: Column, confidence: Column, is_learned: bool) -> Column:
        return F.struct(
            mention["start"].alias("start"),
            F.array_position(F.lit(list(kinds)), mention["kind"]).alias("order"),
            mention["end"].alias("end"),
            mention["kind"].alias("kind"),
            confidence.cast("double").alias("confidence"),
            F.lit(is_learned).alias("learned"),
        )

    learned_span = to_span(F.struct("start", "end", "kind"), F.col("confidence"), True)
    candidates = doc_mentions.select("row", F.inline("candidates")).select(
        "row", "start", "end", "value"
    )
    learned_spans = (
        salted_join(candidates, values, "value")
        .groupBy("row")
        .agg(F.collect_list(learned_span).alias("added"))
    )
    detector_spans = doc_mentions.select(
        "row",
        *DOCUMENT_KEYS,
        F.transform("seeds", lambda m: to_span(m, F.lit(1), False)).alias("own")
    )
    sorted_spans = F.sort_array(F.concat("own", F.coalesce("added", F.array())))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("order"))
    joined = detector_spans.join(
        broadcast_if_small(materialize(learned_spans)), "row", "left"
    )
    return joined.select(*DOCUMENT_KEYS, spans.alias("spans"))
