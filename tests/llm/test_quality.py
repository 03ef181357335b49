import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtide.llm import jobs_sql
from tagtide.llm.binomial import lower_tail_p_value
from tagtide.llm.jobs import quality_verdicts
from tagtide.llm.quality import (
    QualityRule,
    calibrate_cutoffs,
    filter_quality,
    apply_quality_rules,
)
from tagtide.llm.tables import LABELS
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import edge_case_documents, random_text, table

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    freqs = Counter(ngrams)
    repeated = {
        n + i for n, ngram in enumerate(ngrams) if freqs[ngram] > 1 for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def binomial_tail(events: int, trials: int, rate: float) -> float:
    def log_pmf(k: int) -> float:
        log_comb = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return log_comb + k * math.log(rate) + (trials - k) * math.log1p(-rate)

    return sum(math.exp(log_pmf(k)) for k in range(events + 1))


def test_p_value_matches_binomial_lower_tail(spark):
    cases = [(0, 0), (0, 1), (0, 59), (1, 20), (3, 100), (21, 500)]
    cases += [(49_500, 10**6), (50_000, 10**6)]
    input_df = table(spark, [*cases, (6, 100)], "events long, trials long")
    actual = input_df.select(
        lower_tail_p_value(F.col("events"), F.col("trials"), 0.05)
    ).collect()
    expected = [*(binomial_tail(*case, 0.05) for case in cases), 1]
    assert [value for (value,) in actual] == pytest.approx(expected, rel=1e-7)


def test_computes_edge_case_counts_and_applies_only_base_rules_without_labels(spark):
    boundary_texts = [
        f"a b c d e {random_text(1, n_filler)} a b c d e" for n_filler in (39, 40)
    ]
    texts = [
        *boundary_texts,
        "a " * 6,
        "x\r\nx\n \n \nx\n#|&",
        *(random_text(n, 80, 4) for n in range(30)),
    ]
    documents = [*edge_case_documents(), *enumerate(texts, 100)]
    result_df = filter_quality(table(spark, documents), table(spark, [], LABELS.ddl))
    assert Counter(rows(result_df, "doc_id", *COUNT_COLUMNS, "kept")) == Counter(
        (row[0], *counts(row[1]), not counts(row[1])[-1]) for row in documents
    )
    assert filter_quality(
        table(spark, []), table(spark, [(1, 1)], LABELS.ddl)
    ).isEmpty()


def test_calibrates_cutoffs_per_stratum_only_with_enough_labels(spark):
    def make_text(seed: int, symbol_interval: int) -> str:
        words = random_text(seed, 60).split()
        return " ".join(
            word + "#" * (i % symbol_interval == 0) for i, word in enumerate(words)
        )

    documents = []
    labels = [(None, 0), (0, None), (1, 0)]
    for lang, size, good_interval in [
        ("en", 200, 60),
        (None, 200, 60),
        ("code", 200, 2),
        ("rare", 20, 60),
    ]:
        for n in range(len(documents), len(documents) + size):
            documents.append((n, make_text(n, good_interval if n % 5 else 2), lang))
            labels.append((n, int(n % 5 > 0)))
    result_df = filter_quality(
        table(spark, documents), table(spark, labels * 2, LABELS.ddl)
    )
    assert rows(result_df.filter("not kept"), "doc_id", "failed_rules") == [
        (n, ["symbols"]) for n in range(0, 400, 5)
    ]


def test_false_rejection_bound_holds_jointly_across_strata(spark):
    """Good documents score uniformly on (0, 1), so cutoff c has true false rejection rate 1 - c."""
    rng = random.Random(0)
    n_strata = 40
    stratum_size = 600
    scored = [
        (n, str(n % n_strata), rng.random() if n % 7 else rng.uniform(0.8, 1), False)
        for n in range(n_strata * stratum_size)
    ]
    ddl = "doc_id long, stratum string, score double, base_failed boolean"
    metrics_df = table(spark, scored, ddl)
    labels_df = table(spark, [(n, int(n % 7 > 0)) for n, *_ in scored], LABELS.ddl)
    rules = [QualityRule("score", "score", 1.0, 0.81)]
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labels_df, 0.1, 0.05, rules, false_rejection_cost=0
    )
    cutoffs = cutoffs_df.collect()
    assert len(cutoffs) == n_strata and all(
        0.9 <= row.cutoff <= 0.98 for row in cutoffs
    )
    for row in cutoffs:
        good = [
            score for n, stratum, score, _ in scored if stratum == row.stratum and n % 7
        ]
        assert (row.n_good, row.good_rejected) == (
            len(good),
            sum(s > row.cutoff for s in good),
        )
        assert binomial_tail(row.good_rejected, row.n_good, 0.1) <= 0.05 / n_strata
    stratum_df = metrics_df.filter(F.col("stratum") == cutoffs[0].stratum)
    result_df = apply_quality_rules(
        stratum_df.withColumn("score", F.lit(cutoffs[0].cutoff)), cutoffs_df, rules
    )
    assert result_df.filter("not kept").isEmpty()


def test_job_matches_sql_counts_and_retains_good_documents(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        result_df.select("doc_id", *COUNT_COLUMNS), jobs_sql.QUALITY_COUNTS, sample_dir
    )
    labelled_df = result_df.join(spark.read.parquet(LABELS.path(sample_dir)), "doc_id")
    assert set(rows(labelled_df.filter("not base_failed and not kept"), "quality")) == {
        (0,)
    }
