"""Tests that estimates stay within their error bounds, even when sketches have to compress."""

import random
from collections import Counter

import numpy as np
import pytest

from tagtide.operators.sketches import estimate_answerers_between
from tagtide.plans import estimates
from tagtide.plans.text_sql import TERM_COUNTS
from tagtide.sources.inputs import read_table
from tests.compare import rows, run_sql
from tests.tables import HUGE_ID, day, question_text_rows, write_tables


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory) -> str:
    rng = random.Random(5)
    snapshots = [
        {"queried_tag": "tag", "snapshot_date": day(n)} for n in (1, 2, 7, 8)
    ] * 15_000
    bodies = [
        " ".join(f"word{int(rng.paretovariate(0.15))}" for _ in range(2000))
        for _ in range(200)
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        answers=[
            row | {"owner_display_name": f"u{rng.randrange(40_000)}"}
            for row in snapshots
        ],
        questions=[
            row | {"view_count": HUGE_ID + 2 * rng.randrange(10**6)}
            for row in snapshots
        ],
        question_texts=question_text_rows(bodies),
    )


@pytest.fixture(params=["odd_dir", "sample_dir", "large_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_within_tolerance(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= 0.04 * exact


def test_answerer_counts(spark, folder, out):
    exact_sql = """
        WITH days AS (SELECT queried_tag, snapshot_date AS day, count(*) FROM answers GROUP BY ALL)
        SELECT days.*, count(DISTINCT owner_display_name) FILTER (snapshot_date = day),
               count(DISTINCT owner_display_name)
        FROM days JOIN answers USING (queried_tag) WHERE snapshot_date BETWEEN day - 6 AND day
        GROUP BY ALL ORDER BY ALL"""
    exact_rows = [tuple(row.values()) for row in run_sql(exact_sql, folder).to_pylist()]
    result = rows(estimates.approx_answerer_counts(spark, folder, out))
    for row, exact in zip(result, exact_rows, strict=True):
        assert row[:3] == exact[:3]
        assert_within_tolerance(row[3], exact[3])
        assert_within_tolerance(row[4], exact[4])

    sketches_df = read_table(spark, out, estimates.ANSWERER_SKETCHES)
    range_sql = f"""
        SELECT count(DISTINCT owner_display_name) AS n FROM answers
        WHERE snapshot_date BETWEEN '{day(2)}' AND '{day(22)}'
        GROUP BY queried_tag ORDER BY queried_tag"""
    result = rows(estimate_answerers_between(sketches_df, day(2), day(22)))
    for (_, estimate), exact in zip(
        result, run_sql(range_sql, folder)["n"].to_pylist(), strict=True
    ):
        assert_within_tolerance(estimate, exact)


def test_view_quantiles(spark, folder):
    exact_sql = """
        SELECT coalesce(list(view_count) FILTER (view_count IS NOT NULL), []) AS counts
        FROM questions GROUP BY queried_tag, snapshot_date ORDER BY queried_tag, snapshot_date"""
    groups = map(np.array, run_sql(exact_sql, folder)["counts"].to_pylist())
    result = rows(estimates.approx_view_quantiles(spark, folder))
    for (_, _, n, *quantiles), counts in zip(result, groups, strict=True):
        assert n == len(counts)
        for estimate, q in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            if n == 0:
                assert estimate is None
                continue
            assert estimate in counts
            assert (counts <= estimate).sum() >= (q - 0.005) * n - 1
            assert (counts < estimate).sum() <= (q + 0.005) * n + 1


def test_frequent_words(spark, folder):
    counts = Counter()
    for row in run_sql(TERM_COUNTS, folder).to_pylist():
        counts[row["term"]] += row["tf"]
    total = counts.total()
    result = rows(estimates.approx_frequent_words(spark, folder))
    assert {word for word, _, _ in result} >= {
        w for w, n in counts.items() if n >= total / 1000
    }
    for word, occurrences, total_words in result:
        assert total_words == total
        assert counts[word] >= total / 2000
        assert 0 <= counts[word] - occurrences <= total / 8000
