"""Quality filtering with risk-controlled cutoffs (Learn then Test; Angelopoulos et al., 2021).

Two base rules are fixed. The others are tightened together over a grid of cutoff levels defined
before any labels are seen. In each stratum, an exact binomial test on the good documents of a
labelled holdout certifies the levels with an acceptable false rejection rate. The levels are
nested, so fixed-sequence testing needs no further correction; the error budget is split across
strata (Bonferroni). Each rule then uses its highest-gain certified cutoff, which cannot reject more
documents than the certified level does.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.functions.arrays import bind_once
from tagtide.llm.binomial import lower_tail_p_value
from tagtide.llm.tables import (
    DOCUMENT_KEYS,
    select_with_document_keys,
    null_safe_lookup_join,
)
from tagtide.llm.words import WORD_PATTERN, shingles, words

# Base rules: minimum word count and maximum percentage of words in repeated n-grams.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

CUTOFF_LEVELS = 20
_ALL_RULES = "*"


@dataclass(frozen=True)
class QualityRule:
    """A SQL expression over the output of ``compute_quality_metrics``, and its cutoff range.

    Rejects values above the cutoff if ``loosest > strictest``, and values below it otherwise.
    """

    name: str
    measure: str
    loosest: float
    strictest: float

    def ladder(self) -> Column:
        step = (self.strictest - self.loosest) / (CUTOFF_LEVELS - 1)
        return F.lit(
            [round(self.loosest + level * step, 6) for level in range(CUTOFF_LEVELS)]
        )

    def rejects(self, cutoff: Column) -> Column:
        value = F.expr(self.measure)
        violates_cutoff = (
            value > cutoff if self.loosest > self.strictest else value < cutoff
        )
        return F.coalesce(violates_cutoff, F.lit(False))


QUALITY_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.05),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 25.0, 8.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.5),
    QualityRule("non_letters", "try_divide(n_non_letters, word_chars)", 0.8, 0.2),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.25),
)


def filter_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
    rules: Sequence[QualityRule] = QUALITY_RULES,
) -> DataFrame:
    """Calibrate the rules on ``labels`` and apply them to ``documents`` (doc_id, text, stratum).

    Returns one row per input row, including duplicates and null ids, with the columns of
    ``compute_quality_metrics`` plus ``failed_rules`` and ``kept``. Texts are not truncated; null
    and empty texts fail the base rules. A null stratum is treated as a regular stratum. A value
    equal to its cutoff passes. Empty input produces no rows, and without labels only the base rules
    apply. Extra columns are ignored, regardless of name.
    """
    metrics = materialize(compute_quality_metrics(documents, stratum))
    cutoffs = calibrate_cutoffs(metrics, labels, max_false_rejection, error_rate, rules)
    return apply_quality_rules(metrics, cutoffs, rules)


def compute_quality_metrics(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute per-document quality metrics and evaluate the base rules.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an earlier
    line. ``n_repeat_words`` counts the words in 5-grams that occur more than once in the text.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = select_with_document_keys(
        documents,
        F.col(stratum).alias("stratum"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("joined", F.concat_ws("", "words"))

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace("joined", pattern, ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("joined"),
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": bind_once(
            shingles(F.col("words"), REPEAT_WINDOW), _count_repeated_ngram_words
        ),
        "n_lines": F.size("lines"),
        "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}]+"),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
    }
    metrics = tokenized.select(
        *DOCUMENT_KEYS,
        "stratum",
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    error_rate: float = 0.05,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    false_rejection_cost: int = 100,
) -> DataFrame:
    """Choose a cutoff per stratum and rule from ``labels`` (doc_id, quality: 1 good, 0 bad).

    With probability ``1 - error_rate``, simultaneously in all strata, the combined rules reject at
    most ``max_false_rejection`` of the good documents that pass the base rules. This assumes the
    labelled documents are a random sample. Null labels are ignored, and conflicting labels resolve
    to good.

    A rule's gain is the number of bad documents it rejects, minus ``false_rejection_cost`` per good
    document rejected. Each rule uses the median of the certified cutoffs with the highest gain. No
    row is returned if the gain is not positive or there are too few labels to certify a level.
    ``p_value`` refers to the strictest certified level.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_rate < 0.5):
        raise ValueError(
            "The rejection rate must lie in (0, 1), and the error rate in (0, 0.5)."
        )
    rejection_counts = materialize(_count_holdout_rejections(metrics, labels, rules))
    is_joint = F.col("rule") == _ALL_RULES
    n_strata = max(rejection_counts.filter(is_joint & (F.col("level") == 0)).count(), 1)
    p_value = lower_tail_p_value(
        F.col("good_rejected"), F.col("n_good"), max_false_rejection
    )
    level_window = Window.partitionBy("stratum", "level")
    certified = (
        rejection_counts.withColumn(
            "p_value", F.max(F.when(is_joint, p_value)).over(level_window)
        )
        .filter(~is_joint & (F.col("p_value") <= error_rate / n_strata))
        .withColumn(
            "gain",
            F.col("bad_rejected") - false_rejection_cost * F.col("good_rejected"),
        )
    )
    candidate = F.struct(
        "level", "gain", "cutoff", "n_good", "good_rejected", "bad_rejected"
    )
    candidates = certified.groupBy("stratum", "rule").agg(
        F.max("gain").alias("best_gain"),
        F.max("p_value").alias("p_value"),
        F.sort_array(F.collect_list(candidate)).alias("options"),
    )
    best = F.filter("options", lambda option: option["gain"] == F.col("best_gain"))
    median = F.slice(best, F.ceil(F.size(best) / 2).cast("int"), 1)
    positive_gain = candidates.filter(F.col("best_gain") > 0)
    return positive_gain.select("stratum", "rule", F.inline(median), "p_value").drop(
        "level", "gain"
    )


def apply_quality_rules(
    metrics: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES
) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. The cutoffs may be calibrated on a different corpus."""
    cutoff_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    stratum_cutoffs = materialize(
        cutoffs.groupBy("stratum").agg(cutoff_by_rule.alias("cutoffs"))
    )
    failed = (
        F.when(rule.rejects(F.col("cutoffs")[rule.name]), rule.name) for rule in rules
    )
    return (
        null_safe_lookup_join(metrics, stratum_cutoffs, "stratum", how="left")
        .withColumn("failed_rules", F.array_compact(F.array(*failed)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("cutoffs")
    )


def _count_holdout_rejections(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count holdout rejections per stratum and level, for each rule and for all rules combined."""

    def first_failing_level(rule: QualityRule) -> Column:
        return F.size(F.filter(rule.ladder(), lambda cutoff: ~rule.rejects(cutoff)))

    def sum_rejected(count_col: str) -> Column:
        return F.sum(
            F.when(F.col("first_level") <= F.col("level"), F.col(count_col)).otherwise(
                0
            )
        )

    valid_labels = labels.filter(F.col("quality").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") > 0).alias("is_good")
    )
    holdout = metrics.filter(~F.col("base_failed")).join(doc_labels, "doc_id")
    levels = holdout.select(
        "stratum", "is_good", F.array(*map(first_failing_level, rules)).alias("levels")
    )
    rule_names = [rule.name for rule in rules]
    level_by_rule = F.map_from_arrays(
        F.lit([*rule_names, _ALL_RULES]),
        F.array_append("levels", F.array_min("levels")),
    )
    cutoff_grids = F.map_from_arrays(
        F.lit(rule_names), F.array(*(rule.ladder() for rule in rules))
    )
    return (
        levels.select(
            "stratum", "is_good", F.explode(level_by_rule).alias("rule", "first_level")
        )
        .groupBy("stratum", "rule", "first_level")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(CUTOFF_LEVELS - 1))))
        .groupBy("stratum", "rule", "level")
        .agg(
            F.sum("good").alias("n_good"),
            sum_rejected("good").alias("good_rejected"),
            sum_rejected("bad").alias("bad_rejected"),
        )
        .withColumn("cutoff", cutoff_grids[F.col("rule")][F.col("level")])
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicate n-grams adjacent."""

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_repeated(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                *(F.get(sorted_ngrams, i + step)["text"] for step in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    ngrams = F.transform(
        windows, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
    )
    count = bind_once(
        bind_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
    )
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), count).otherwise(
        0
    )
