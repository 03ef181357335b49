import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtide.llm.jobs import token_totals
from tagtide.llm.token_ledger import TokenLedger
from tagtide.llm.tokenizer import default_vocabulary_path
from tagtide.llm.words import WORD_PATTERN, word_count
from tagtide.sources.files import Location
from tests.compare import rows
from tests.llm.corpus import edge_case_documents, table

CHANGES_DDL = "doc_id long, text string, lang string, source string, deleted boolean"
SPARK_COUNTERS = {"words": word_count, "chars": F.length}
PYTHON_COUNTERS = {
    "words": lambda text: len(re.findall(WORD_PATTERN, text)),
    "chars": len,
}


def compute_expected_counts(
    documents: list[tuple], counters: dict = PYTHON_COUNTERS
) -> set[tuple]:
    n_docs, n_tokens = Counter(), Counter()
    for _, text, lang, source, *_ in documents:
        for name, count_tokens in counters.items():
            n_docs[source, lang, name] += 1
            n_tokens[source, lang, name] += count_tokens(text or "")
    return {(*key, n_docs[key], n_tokens[key]) for key in n_docs}


def test_totals_match_full_recount_after_upserts_and_deletes(spark, out):
    ledger = TokenLedger(spark, out, SPARK_COUNTERS)
    assert ledger.totals().isEmpty()
    assert ledger.commit("first", table(spark, edge_case_documents(), CHANGES_DDL))
    assert set(rows(ledger.totals())) == compute_expected_counts(edge_case_documents())

    upserts = [
        (8, "now shorter", "en", "b"),
        (4, "One", "en", "moved"),
        (99, "new", None, None),
    ]
    deletes = [(doc_id, None, None, None, True) for doc_id in (6, 6, None, 12345)]
    assert ledger.commit(
        "second/part 1", table(spark, [*upserts, *deletes], CHANGES_DDL)
    )
    current = [
        *(row for row in edge_case_documents() if row[0] not in (8, 4, 6, None)),
        *upserts,
    ]
    assert set(rows(ledger.totals())) == compute_expected_counts(current)

    reopened = TokenLedger(spark, out, SPARK_COUNTERS)
    assert not reopened.commit(
        "first", table(spark, edge_case_documents(), CHANGES_DDL)
    )
    assert reopened.commit("empty", table(spark, [], CHANGES_DDL))
    assert set(rows(reopened.totals())) == compute_expected_counts(current)


def test_batch_retried_after_failed_commit_is_counted_once(spark, out, monkeypatch):
    def fail_commit(_):
        raise OSError("stopped")

    ledger = TokenLedger(spark, out, SPARK_COUNTERS)
    batch = [(1, "a b", "en", "s")]
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Location, "touch", fail_commit)
        ledger.commit("only", table(spark, batch, CHANGES_DDL))
    assert ledger.totals().isEmpty()
    assert ledger.commit("only", table(spark, batch, CHANGES_DDL))
    assert set(rows(ledger.totals())) == compute_expected_counts(batch)


def test_sync_counts_only_changed_documents(spark, out):
    before = edge_case_documents()
    after = [
        *before[1:8],
        (9, "revised", None, None),
        *before[10:],
        (50, "new", "en", "z"),
    ]
    TokenLedger(spark, out, {"words": word_count}).sync("1", table(spark, before))

    def count_changed_or_raise(text):
        return F.when(
            text.isin("revised", "new", before[7][1]), word_count(text)
        ).otherwise(F.raise_error("counted again"))

    ledger = TokenLedger(spark, out, {"words": count_changed_or_raise})
    assert ledger.sync("2", table(spark, after)) and not ledger.sync(
        "2", table(spark, [])
    )
    assert set(rows(ledger.totals())) == compute_expected_counts(
        after, {"words": PYTHON_COUNTERS["words"]}
    )
    ledger_with_new_counter = TokenLedger(spark, out, SPARK_COUNTERS)
    ledger_with_new_counter.sync("3", table(spark, after))
    assert set(rows(ledger.totals())) == compute_expected_counts(after)
    ledger_with_new_counter.sync("4", table(spark, []))
    assert ledger.totals().isEmpty()


def test_old_deltas_are_not_read_after_compaction(spark, out):
    ledger = TokenLedger(spark, out, SPARK_COUNTERS, compact_every=2)
    initial = edge_case_documents()
    ledger.commit("1", table(spark, initial, CHANGES_DDL))
    ledger.commit("2", table(spark, [(7, "now shorter", "en", "a")], CHANGES_DDL))
    # Corrupt the existing delta files so that any later read of them fails.
    for file in ledger.deltas().inputFiles():
        Path.from_uri(file).write_text("unreadable")
    deletes = [(doc_id, None, None, None, True) for doc_id in (7, 8, None)]
    ledger.commit("3", table(spark, deletes, CHANGES_DDL))
    remaining = [row for row in initial if row[0] not in (7, 8, None)]
    assert set(rows(ledger.totals())) == compute_expected_counts(remaining)
    for batch_id, documents in (("4", initial[2:]), ("5", remaining)):
        ledger.sync(batch_id, table(spark, documents))
        assert set(rows(ledger.totals())) == compute_expected_counts(documents)
    assert not ledger.commit("1", table(spark, initial, CHANGES_DDL))
    assert len(list(Path(out).glob("batches/*/held"))) == 2


def test_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(default_vocabulary_path())
    counters = {
        "words": PYTHON_COUNTERS["words"],
        "byte_bpe_50k": lambda text: len(tokenizer.encode(text)),
    }
    sample = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = compute_expected_counts(
        [tuple(row.values()) for row in sample], counters
    )
    assert set(rows(token_totals(spark, sample_dir, batch_id="all"))) == expected
