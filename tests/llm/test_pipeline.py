from collections import Counter

import pytest

import corpus_pipeline
from tagtide import execution
from tagtide.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tagtide.llm.token_planes import read_chunk_index
from tests.compare import rows
from tests.llm.corpus import edge_case_documents, random_text, table
from tests.parallel import run_cases_concurrently

STAGES = dict(corpus_pipeline.STAGES)
LOWEST, HIGHEST = -(2**63), 2**63 - 1


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a test corpus and return its directory.

    It has 300 clean documents, plus low-quality, duplicate and benchmark-contaminated documents
    with IDs starting at 1000.
    """
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = [random_text(100 + n, 80) for n in range(300)]
    low_quality = [
        *(random_text(500 + n, 80).replace(" ", " | ") for n in range(30)),
        "too short",
        "spam " * 50,
    ]
    duplicates = [clean[0], clean[0], clean[1].replace(" ", "  ").capitalize()]
    contaminated = [
        f"{random_text(900 + n, 200)} {random_text(11, 20)}" for n in range(3)
    ]
    indexed_texts = [
        *enumerate(clean),
        *enumerate([*low_quality, *duplicates, *contaminated], 1000),
    ]
    documents = [(n, text, "en", "abc"[n % 3], len(text)) for n, text in indexed_texts]
    labels = [*((n, 1) for n in range(200)), *((n, 0) for n in range(1000, 1010))]
    tables = {
        DOCUMENTS: documents,
        LABELS: labels,
        BENCHMARK: [(1, random_text(11, 20))],
    }
    for spec, records in tables.items():
        table(spark, records, spec.ddl).write.parquet(spec.path(path))
    return path


@pytest.fixture(scope="module")
def staged(spark, folder):
    def run_stage(case: tuple):
        name, is_empty = case
        return STAGES[name](
            spark, table(spark, [] if is_empty else edge_case_documents()), folder
        )

    return run_cases_concurrently(
        run_stage, [(name, is_empty) for name in STAGES for is_empty in (False, True)]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [6, 7, 8, 8, 9, 10, 10, None, None]),
        ("simhash_near_dedup", [LOWEST, 1, 4, 5, 6, 7, 8, 10, 10, HIGHEST, None, None]),
        (
            "benchmark_decontamination",
            [LOWEST, 1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10, HIGHEST, None, None],
        ),
    ],
)
def test_filters_retain_expected_edge_case_rows_unchanged(staged, name, kept):
    result_df = staged((name, False))
    assert result_df.schema.simpleString() == DOCUMENTS.schema.simpleString()
    actual = rows(result_df.drop("n_chars"))
    assert [row[0] for row in actual] == kept and set(actual) <= set(
        edge_case_documents()
    )


def test_mixing_upsamples_whole_edge_case_rows(staged):
    actual = Counter(rows(staged(("source_mixing", False)).drop("n_chars")))
    input_counts = Counter(
        row for row in edge_case_documents() if row[0] not in (1, 2, 3)
    )
    assert actual == {
        row: count * (1 if row[0] == 7 else 3) for row, count in input_counts.items()
    }


def test_token_output_packs_all_edge_case_rows(staged):
    packed = rows(staged(("token_output", False)), "doc_id")
    assert Counter(packed) == Counter(row[:1] for row in edge_case_documents())


@pytest.mark.parametrize("name", STAGES)
def test_empty_input_produces_empty_output(staged, name):
    assert staged((name, True)).isEmpty()


@pytest.mark.parametrize("broadcast_bytes", [0, execution.BROADCAST_FILE_BYTES])
def test_pipeline_writes_only_clean_documents_in_target_proportions(
    spark, folder, out, nothing_is_small, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(execution, "BROADCAST_FILE_BYTES", broadcast_bytes)
    packed = corpus_pipeline.run(spark, folder, out).orderBy("start").collect()
    assert (
        {n for n in range(300) if n % 3}
        <= {row.doc_id for row in packed}
        <= set(range(300))
    )
    assert Counter(row.doc_id % 3 for row in packed) == {0: 50, 1: 100, 2: 150}
    assert packed[-1].start == sum(row.n_tokens for row in packed[:-1])
    stored_token_count = read_chunk_index(spark, out).groupBy().sum("n_ids").first()[0]
    assert stored_token_count == sum(row.n_tokens for row in packed)
