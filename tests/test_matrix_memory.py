"""Test that per-task memory during topic fitting does not grow with corpus or vocabulary size."""

import tracemalloc
import weakref
from operator import length_hint
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tagtide.operators import dense, lsa, sparse
from tagtide.plans.text import read_corpus, read_rules
from tests import brute_force
from tests.compare import rows
from tests.tables import question_text_rows, write_tables


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def reconstruct_gram_matrix(space: lsa.LatentSpace, corpus: str) -> np.ndarray:
    """Reconstruct X^T X, which is invariant to rotations of axes with equal singular values."""
    corpus_filter = F.col("corpus") == corpus
    axes = np.array(
        [
            vector
            for _, vector in rows(space.axes.filter(corpus_filter), "row", "vector")
        ]
    )
    _, singular_values = zip(
        *rows(space.spectrum.filter(corpus_filter), "axis", "singular_value")
    )
    return (axes * singular_values) @ (axes * singular_values).T


def test_splitting_wide_basis_into_panels_preserves_result(
    spark, tmp_path, monkeypatch
):
    documents = [
        *question_text_rows(brute_force.planted_titles([30, 20, 20]), "wide"),
        *question_text_rows(["alpha beta", "alpha", None, None] * 10, "narrow", 1000),
    ]
    input_dir = write_tables(tmp_path, question_texts=documents)
    fit_args = read_corpus(spark, input_dir, "title", corpus="tag"), read_rules(
        spark, input_dir
    )
    baseline_space = lsa.fit_latent_space(*fit_args)
    original_narrow_parts = dense.narrow_parts
    peak_sizes = []

    def spy_narrow_parts(partials, parts):
        sizes_df = partials.groupBy("corpus", "part", "offset").agg(
            F.sum(F.size("vector")).alias("n")
        )
        peak_sizes.append(max(rows(sizes_df, "n"))[0])
        return original_narrow_parts(partials, parts)

    monkeypatch.setattr(sparse, "MAX_PANEL_VALUES", 200)
    monkeypatch.setattr(dense, "narrow_parts", spy_narrow_parts)
    panelled_space = lsa.fit_latent_space(*fit_args)
    assert peak_sizes[-1] <= 200 < peak_sizes[0]
    for corpus in ("wide", "narrow"):
        np.testing.assert_allclose(
            reconstruct_gram_matrix(panelled_space, corpus),
            reconstruct_gram_matrix(baseline_space, corpus),
            atol=1e-9,
        )


def test_band_of_long_documents_is_unpacked_incrementally():
    offsets = np.arange(0, 4_000_001, 100, dtype=np.int32)
    entries = np.arange(4_000_000)
    terms, weights = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (entries % 100, entries / 2)
    )
    band = pa.table({"doc_id": range(40_000), "terms": terms, "weights": weights})
    sums = []
    peak_bytes = measure_peak_bytes(
        lambda: sums.extend(block.values.sum() for block in sparse.Block.slices(band))
    )
    assert sum(sums) == entries.sum() / 2
    assert peak_bytes < band.nbytes / 4


def test_vectors_are_normalized_without_copying_block():
    values = np.random.default_rng(0).normal(size=(20_000, 50))
    expected = brute_force.normalize_rows(values.copy())
    tables = []
    product = sparse.BlockProduct(
        pa.scalar("all"), pa.scalar(0), np.arange(len(values)), values
    )

    def fake_times(axes, finish, ddl):
        assert (
            measure_peak_bytes(lambda: tables.append(finish(product)))
            < values.nbytes / 2
        )
        return SimpleNamespace(withColumnRenamed=lambda *names: tables[0])

    normalized = lsa.project_to_unit_vectors(SimpleNamespace(times=fake_times), None)
    np.testing.assert_allclose(dense.to_matrix(normalized["vector"]), expected)


def test_band_count_grows_only_when_bands_reach_capacity(spark):
    vocabulary_df = spark.range(1).selectExpr("'all' AS corpus")
    columns = (
        "'all' AS corpus",
        "id AS doc_id",
        "array(0L) AS terms",
        "array(1D) AS weights",
    )
    corpora = (
        spark.range(size).selectExpr(*columns)
        for size in (400_000, 6_000_000, 16_000_000)
    )
    assert [sparse.TermMatrix.of(df, vocabulary_df).max_bands for df in corpora] == [
        8,
        8,
        10,
    ]


def striped_matrix(
    spark, num_docs: int, doc_length: int, num_terms: int
) -> sparse.TermMatrix:
    """Build a matrix giving each document the next ``doc_length`` terms cyclically, with weight 1."""
    vectors_df = spark.range(num_docs).selectExpr(
        "'all' AS corpus",
        "id AS doc_id",
        f"transform(sequence(0, {doc_length - 1}), n -> (id * {doc_length} + n) % {num_terms}) AS terms",
        f"array_repeat(1D, {doc_length}) AS weights",
    )
    return sparse.TermMatrix.of(
        vectors_df, spark.range(num_terms).selectExpr("'all' AS corpus")
    )


def test_serialized_band_size_is_close_to_raw_weight_size(spark):
    def measure_size(band: pa.Table) -> pa.Table:
        return pa.table({"bytes": [band.nbytes]})

    ones_df = spark.range(100).selectExpr(
        "'all' AS corpus", "id AS row", "array(1D) AS vector"
    )
    with striped_matrix(spark, 20_000, 5, 100).in_bands() as bands:
        sizes = rows(bands.slices.applyInArrow(measure_size, "bytes bigint"))
        _, gram_product = dense.sum_partials(bands.gram_times(ones_df).toArrow())
    assert np.sum(sizes) < 1.5 * 8 * 100_000
    assert gram_product.tolist() == [[5000.0]] * 100


def test_take_rows_does_not_copy_panel():
    panel = np.arange(1e6).reshape(-1, 50)
    indices = np.array([19_999, 0, 3000, 2999])
    results = []
    vectors = pa.Table.from_batches(dense.to_table("all", panel).to_batches(3000))[
        "vector"
    ]
    assert (
        measure_peak_bytes(lambda: results.append(dense.take_rows(vectors, indices)))
        < panel.nbytes / 10
    )
    assert np.array_equal(results[0], panel[indices])


def test_iter_sorted_groups_is_lazy_and_rejects_unsorted_input():
    batches = iter(pa.table({"part": [-1, 0, 0, 0, 2, 5, 5]}).to_batches(2))
    parts = (
        group["part"].to_pylist() for group in dense.iter_sorted_groups(batches, "part")
    )
    assert next(parts) == [-1] and length_hint(batches) == 3
    assert list(parts) == [[0, 0, 0], [2], [5, 5]]
    with pytest.raises(ValueError, match="ordered by part"):
        list(dense.iter_sorted_groups(pa.table({"part": [1, 0]}).to_batches(), "part"))


def test_block_multiplication_loads_one_shard_at_a_time():
    terms = np.arange(100_000)
    width = 50
    products = []
    block = sparse.Block(
        100, terms // 1000, terms * 7 % len(terms), np.ones(len(terms))
    )
    shards = (
        dense.to_table("all", np.outer(term_ids, np.ones(width)), term_ids)
        for term_ids in np.split(terms, 50)
    )
    peak_bytes = measure_peak_bytes(lambda: products.append(block.times_shards(shards)))
    assert peak_bytes < len(terms) * width * 8 / 4
    sums = block.columns.reshape(100, -1).sum(axis=1)
    assert np.array_equal(products[0], np.outer(sums, np.ones(width)))


def test_multi_shard_vocabulary_yields_complete_products(spark, settings):
    def product_to_table(product: sparse.BlockProduct) -> pa.Table:
        return dense.to_table(product.corpus, product.values, product.doc_ids)

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    factor_df = spark.range(10_000).selectExpr(
        "'all' corpus", "id row", "array(1D, id) vector"
    )
    product = striped_matrix(spark, 1000, 10, 10_000).times(
        factor_df, product_to_table, dense.DENSE_DDL
    )
    ids, vectors = dense.in_row_order(product.toArrow())
    assert ids.tolist() == list(range(1000))
    assert vectors.tolist() == [[10, 100 * doc_id + 45] for doc_id in range(1000)]


def test_copied_batches_do_not_retain_source_array():
    values = np.ones((10_000, 3))
    values_ref = weakref.ref(values)
    batches = list(dense.iter_copied_batches(dense.to_table("all", values)))
    del values
    assert values_ref() is None
    assert pa.Table.from_batches(batches).equals(
        dense.to_table("all", np.ones((10_000, 3)))
    )


def test_large_band_is_packed_in_block_sized_chunks(spark, monkeypatch):
    monkeypatch.setattr(sparse, "MAX_BLOCK_LOAD", 10_000)
    matrix = striped_matrix(spark, 21_000, 5, 100)
    assert (matrix.max_bands, matrix.max_blocks) == (2, 19)
    chunk_stats_df = matrix.rows.groupBy("piece").agg(
        F.count("*"), F.count_distinct("band")
    )
    _, sizes, band_counts = zip(*chunk_stats_df.collect())
    assert sum(sizes) == 21_000 and set(band_counts) == {1}
    assert max(sizes) * (5 + sparse.LOAD_PER_DOCUMENT) < 1.1 * sparse.MAX_BLOCK_LOAD


@pytest.mark.parametrize(("height", "terms"), [(40_000, 500), (500, 40_000)])
def test_projection_memory_scales_with_smaller_matrix_dimension(height, terms):
    entries, width, sums = np.arange(40_000), 200, []
    block = sparse.Block(
        height, entries * height // len(entries), entries * 7 % terms, entries + 1.0
    )
    term_ranges = np.split(np.arange(terms), 50)
    shards = (
        dense.to_table("all", np.outer(term_ids, np.ones(width)), term_ids)
        for term_ids in term_ranges
    )
    peak_bytes = measure_peak_bytes(
        lambda: sums.extend(part.sum(axis=1) for part in block.times_in_parts(shards))
    )
    assert peak_bytes < 40_000 * width * 8 / 4
    expected = np.bincount(block.rows, block.columns * block.values) * width
    assert np.array_equal(np.concatenate(sums), expected)


def test_short_document_products_are_emitted_as_bounded_partials(spark):
    def product_to_partial(product: sparse.BlockProduct) -> pa.Table:
        values, ids = product.values, product.doc_ids
        return dense.to_table(product.corpus, values, ids, part=product.part, offset=0)

    matrix = striped_matrix(spark, 20_000, 1, 100)
    factor_df = spark.range(100).selectExpr(
        "'all' corpus", "id row", "array(1D, id) vector"
    )
    product = matrix.times(factor_df, product_to_partial, dense.PARTIAL_DDL).toArrow()
    parts, sizes = np.unique(product["part"].to_numpy(), return_counts=True)
    assert sizes.max() < 20_000 / matrix.max_blocks / 4
    assert parts.max() < matrix.max_parts
    ids, vectors = dense.in_row_order(product)
    assert ids.tolist() == list(range(20_000))
    assert vectors.tolist() == [[1, doc_id % 100] for doc_id in range(20_000)]


def test_add_gram_product_avoids_full_width_intermediates():
    entries = np.arange(10_000)
    panel = np.arange(2e6).reshape(-1, 200)
    block = sparse.Block(len(entries), entries, entries, entries * 0 + 3.0)
    gram_product = np.zeros_like(panel)
    vectors = pa.Table.from_batches(dense.to_table("all", panel).to_batches(3000))[
        "vector"
    ]
    assert (
        measure_peak_bytes(
            lambda: block.add_gram_product(vectors, gram_product, entries[::-1])
        )
        < panel.nbytes
    )
    assert np.array_equal(gram_product, 9 * panel)


def test_accumulate_partial_does_not_copy_multi_panel_input():
    terms = np.arange(10_000) * 2
    values = np.arange(1e6).reshape(-1, 100)
    partial_sum = pa.concat_tables(
        dense.to_table(
            "all", values[::-1, start:end], terms[::-1], part=0, offset=start
        )
        for start, end in ((0, 60), (60, 100))
    )
    total = np.ones_like(values)
    assert (
        measure_peak_bytes(lambda: dense.accumulate_partial(total, terms, partial_sum))
        < values.nbytes / 4
    )
    assert np.array_equal(total, values + 1)
