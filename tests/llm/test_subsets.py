import pytest
from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.llm import subsets
from tagtide.llm.subsets import BloomFilter, listed_rows, unlisted_rows
from tests.compare import rows
from tests.llm.corpus import table


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(1000), F.xxhash64("id"))
    probe_df = spark.range(100_000)
    matched_ids = {row.id for row in bloom_filter.passed(probe_df).collect()}
    assert set(range(1000)) <= matched_ids and len(matched_ids) < 1500
    assert bloom_filter.stopped(probe_df).count() == 100_000 - len(matched_ids)


@pytest.mark.parametrize("words", [1, subsets.MAX_FILTER_WORDS])
def test_large_semi_and_anti_joins_are_exact(
    spark, nothing_is_small, monkeypatch, words
):
    monkeypatch.setattr(subsets, "MAX_FILTER_WORDS", words)
    ids = [0, 0, *range(1, 300), None, None]
    lookup_ids = [*range(0, 400, 7), 7, None]
    input_df = table(spark, zip(ids), "doc_id bigint")
    lookup_df = materialize(
        table(spark, zip(lookup_ids), "doc_id int").select("doc_id")
    )
    for filter_rows, keep_matches in ((listed_rows, True), (unlisted_rows, False)):
        expected = [
            (doc_id,) for doc_id in ids if (doc_id in lookup_ids) == keep_matches
        ]
        assert rows(filter_rows(input_df, lookup_df, "doc_id"), "doc_id") == expected
    assert unlisted_rows(input_df, lookup_df.limit(0), "doc_id").count() == len(ids)
