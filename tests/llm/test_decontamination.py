import random

import pytest

from tagtide.execution import materialize
from tagtide.llm import decontamination, jobs_sql, subsets
from tagtide.llm.decontamination import find_contamination
from tagtide.llm.jobs import benchmark_leaks
from tagtide.llm.tables import BENCHMARK
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import edge_case_documents, random_text, table


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[n : n + 5]) for n in range(len(words) - 4)}


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_find_contamination_matches_brute_force_containment(
    spark, as_on_a_cluster, percent
):
    rng = random.Random(percent)
    items = [
        random_text(n, length)
        for n, length in enumerate([*range(5, 45), 68, 69, 132, 300])
    ]

    def make_noisy_excerpt(item: str) -> str:
        words = item.split()
        prefix = words[
            : len(words) - rng.choice([0, rng.randrange(len(words) * 2 // 3)])
        ]
        return " ".join("other" if rng.random() < 0.01 else word for word in prefix)

    texts = [
        f"{make_noisy_excerpt(rng.choice(items))} {random_text(n, n % 300)} {make_noisy_excerpt(rng.choice(items))}"
        for n in range(1000, 1600)
    ]
    benchmark_shingles = list(map(shingles, items))
    expected = [
        (doc_id, item_id, len(item & doc_shingles))
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item in enumerate(benchmark_shingles)
        if 100 * len(item & doc_shingles) >= percent * len(item)
    ]
    assert 300 < len(expected) < 1100
    benchmark = table(spark, enumerate(items), BENCHMARK.ddl)
    result = find_contamination(
        table(spark, enumerate(texts)), benchmark, 5, percent / 100
    )
    assert rows(result, "doc_id", "item_id", "n_shared") == expected


def test_handles_edge_case_rows_and_short_item_at_end_of_long_document(spark):
    suffix = ", ".join(random_text(7, 120_000).split()[-6:]).upper()
    items = [
        (1, suffix),
        (2, None),
        (3, ""),
        (4, "Two words"),
        (None, random_text(12, 9)),
    ]
    items += [
        (5, random_text(8, 20)),
        (5, random_text(8, 20)),
        (5, random_text(11, 20)),
    ]
    documents = table(spark, edge_case_documents())
    benchmark = table(spark, items, BENCHMARK.ddl)
    assert rows(find_contamination(documents, benchmark), "doc_id", "item_id") == [
        (7, 1),
        (8, 5),
        (9, 5),
        (10, 5),
        (None, None),
    ]
    assert find_contamination(table(spark, []), benchmark).isEmpty()
    assert find_contamination(documents, table(spark, [], BENCHMARK.ddl)).isEmpty()


def test_shared_boilerplate_generates_no_candidates(spark):
    items = [(n, f"{random_text(0, 24)} {random_text(n, 20)}") for n in range(1, 100)]
    documents = [
        *((n, f"{random_text(0, 24)} {random_text(n, 20)}") for n in range(100, 200)),
        items[6],
    ]
    item_shingles = decontamination._build_item_shingles(
        table(spark, items, BENCHMARK.ddl), 5, 0.8
    )
    candidates = decontamination._candidates(table(spark, documents), item_shingles, 5)
    assert rows(candidates, "doc_id") == [(7,)]


def test_candidate_search_tokenizes_each_document_once(spark):
    items = [(n, random_text(n, length)) for n, length in enumerate([8, 20, 70])]
    item_shingles = decontamination._build_item_shingles(
        table(spark, items, BENCHMARK.ddl), 5, 0.8
    )
    documents = materialize(table(spark, items))
    candidates = decontamination._candidates(documents, materialize(item_shingles), 5)
    plan = candidates._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_benchmark_leaks_matches_sql_with_saturated_filter_and_shuffle_joins(
    spark, sample_dir, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(subsets, "MAX_FILTER_WORDS", 4)
    result = benchmark_leaks(spark, sample_dir)
    assert_matches_sql(result, jobs_sql.BENCHMARK_CONTAINMENT, sample_dir)


def test_benchmark_leaks_matches_sql(spark, sample_dir):
    result = benchmark_leaks(spark, sample_dir)
    assert not result.isEmpty()
    assert_matches_sql(result, jobs_sql.BENCHMARK_CONTAINMENT, sample_dir)
