import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tagtide.llm import bit_slices
from tagtide.llm.jobs import near_duplicate_groups
from tagtide.llm.simhash import find_near_duplicates
from tests.compare import rows
from tests.llm.corpus import edge_case_documents, random_text, table


def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(documents: list[tuple], radius: int) -> list[tuple]:
    """Return (doc_id, fingerprint, component_id) for each document by comparing all pairs."""
    fingerprints = [fingerprint(row[1]) for row in documents]
    components = {fp: {fp} for fp in fingerprints}
    for a, b in combinations(components, 2):
        if (a ^ b).bit_count() <= radius and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    docs_with_id = [
        (row[0], fp) for row, fp in zip(documents, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            fp,
            min(
                (n for n, other in docs_with_id if other in components[fp]),
                default=None,
            ),
        )
        for row, fp in zip(documents, fingerprints)
    ]


def collect_components(spark, documents: list[tuple], **options) -> Counter:
    result = find_near_duplicates(table(spark, documents), **options).collect()
    return Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 10])
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_hamming_radius(
    monkeypatch, radius
):
    monkeypatch.setattr(bit_slices, "COMPARISONS_AT_ONCE", 100)
    rng = np.random.default_rng(radius)
    bit_flips = [
        rng.choice(64, rng.integers(radius + 3), replace=False) for _ in range(400)
    ]
    fingerprints = [
        0xF0E1D2C3B4A59687 ^ sum(1 << int(bit) for bit in bits) for bits in bit_flips
    ]
    bounds = [0, 1, 3, 64, 65, 128, 391, 400]
    batches = bit_slices.find_hamming_pairs(
        np.array(fingerprints, np.uint64), np.array(bounds), radius
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for start, end in pairwise(bounds)
        for i, j in combinations(range(start, end), 2)
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_handles_edge_case_documents(spark):
    assert collect_components(spark, edge_case_documents()) == Counter(
        brute_force_components(edge_case_documents(), 2)
    )
    assert not collect_components(spark, [])


@pytest.mark.parametrize(("radius", "bucket_size"), [(2, 4096), (2, 16), (3, 32)])
def test_dense_clusters_and_chains_stay_connected(
    spark, as_on_a_cluster, radius, bucket_size
):
    near_duplicates = [
        f"{random_text(1, 400)} {random_text(100 + n, 1 + n % 6)}" for n in range(400)
    ]
    words = random_text(2, 900).split()
    chain = [" ".join(words[n : n + 700]) for n in range(200)]
    documents = list(
        enumerate([*chain, *near_duplicates, *[random_text(3, 30)] * 300])
    )[::-1]
    expected = brute_force_components(documents, radius)
    fingerprints = {doc_id: fp for doc_id, fp, _ in expected}
    assert any(
        (fp ^ fingerprints[min_id]).bit_count() > 2 * radius
        for _, fp, min_id in expected
    )
    assert collect_components(
        spark, documents, radius=radius, bucket_size=bucket_size
    ) == Counter(expected)


def test_salting_preserves_exact_and_near_duplicate_groups(spark, nothing_is_small):
    near_duplicates = [
        f"{random_text(1, 400)} {random_text(100 + n, 1)}" for n in range(40)
    ]
    documents = [
        *enumerate([*near_duplicates, *[random_text(3, 30)] * 40, None, ""]),
        (None, random_text(3, 30)),
    ]
    assert collect_components(spark, documents) == Counter(
        brute_force_components(documents, 2)
    )


def test_job_matches_brute_force_components(spark, sample_dir):
    sample = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    expected = brute_force_components(
        [(row["doc_id"], row["text"]) for row in sample], 2
    )
    assert rows(near_duplicate_groups(spark, sample_dir)) == [
        (doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected
    ]
