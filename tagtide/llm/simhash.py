"""Near-duplicate document detection with SimHash (Charikar, 2002; Manku et al., 2007).

Fingerprints are deduplicated first, and their bits are split into ``radius + 2`` bands. Any two
within the Hamming radius agree on at least two bands, so they share a bucket keyed by that pair of
bands. Oversized buckets are split recursively on their remaining bits without losing any matches.
``bit_slices`` compares fingerprints within each bucket, and each task emits a spanning forest
rather than all matching pairs. The join back to documents is salted for very large groups.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagtide.execution import broadcast_if_small, materialize, release_materialized
from tagtide.llm.bit_slices import find_hamming_pairs
from tagtide.llm.tables import DOCUMENT_KEYS, select_with_document_keys
from tagtide.operators.batches import union_batches
from tagtide.operators.components import connected_components
from tagtide.operators.joins import salted_join

HASH_SEED = 42
# Maximum number of distinct fingerprints per bucket; larger buckets are split.
BUCKET_SIZE = 4096

_SHINGLE_BATCH_SIZE = 1 << 15
_BUCKET_KEYS = ["fixed", "key"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Cluster ``documents`` (doc_id, text) transitively by SimHash distance of at most ``radius``.

    Returns one row per input row, including duplicates: doc_id, text_hash, fingerprint, family (the
    group's minimum fingerprint) and component_id (its minimum doc_id, or null if all ids are null).
    Texts are not truncated. Null and blank texts have fingerprint zero and are matched normally.
    Empty input produces no rows. ``bucket_size`` affects only the query plan. A tied bit vote gives
    0, and ``radius`` is inclusive. Extra columns are ignored, regardless of name.
    """
    if not 0 <= radius <= 10 or shingle_words < 1:
        raise ValueError(
            "The radius must be 0 to 10 bits, and a shingle at least one word."
        )
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(select_with_document_keys(documents, fingerprint))
    fingerprint_stats = materialize(
        hashed_docs.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
    )
    buckets = _build_buckets(
        fingerprint_stats.select("fingerprint"), radius, max(bucket_size, 4 << radius)
    )
    components = connected_components(_build_spanning_edges(buckets, radius)).toDF(
        "fingerprint", "family"
    )
    duplicate_groups = materialize(
        _find_duplicate_groups(fingerprint_stats, components)
    )
    release_materialized(fingerprint_stats)
    has_duplicates = F.col("family").isNotNull()
    return salted_join(hashed_docs, duplicate_groups, "fingerprint", how="left").select(
        *DOCUMENT_KEYS,
        "fingerprint",
        F.coalesce("family", "fingerprint").alias("family"),
        F.when(has_duplicates, F.col("first"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
    )


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every shingle, including
    duplicates, is hashed with XXH64. A bit is set if it is set in more than half of the hashes, so
    ties give 0. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return fingerprints(text.cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_words = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_words + 1 if words else 0
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")
        bits = np.unpackbits(batch.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _find_duplicate_groups(
    fingerprint_stats: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each fingerprint in a multi-row group to its ``family`` and minimum id (``first``)."""
    members = fingerprint_stats.join(
        broadcast_if_small(components), "fingerprint", "left"
    )
    members = members.withColumn("family", F.coalesce("family", "fingerprint"))
    groups = members.groupBy("family").agg(
        F.min("first").alias("first"), F.sum("n").alias("n")
    )
    duplicate_groups = materialize(groups.filter(F.col("n") > 1).drop("n"))
    return salted_join(
        members.select("fingerprint", "family"), duplicate_groups, "family"
    )


def _build_buckets(fingerprints: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Bucket fingerprints so that every pair within ``radius`` shares at least one bucket.

    Each bucket is an array of at most ``bucket_size`` fingerprints. ``fixed`` masks the bits on
    which its members agree. Every split fixes more bits, and ``f`` free bits allow at most 2^f
    members, so splitting terminates after a few levels.
    """
    pending, masks, levels = (
        fingerprints.withColumn("fixed", F.lit(0).cast("long")),
        {0},
        [],
    )
    while True:
        splits = (
            F.lit(value)
            for mask in masks
            for value in (mask, _refine_masks(mask, radius))
        )
        refined_masks = F.create_map(*splits).cast("map<bigint, array<bigint>>")[
            F.col("fixed")
        ]
        entries = pending.select("fingerprint", F.explode(refined_masks).alias("fixed"))
        entries = entries.withColumn(
            "key", F.col("fingerprint").bitwiseAND(F.col("fixed"))
        )
        oversized = materialize(
            entries.groupBy(_BUCKET_KEYS).count().filter(F.col("count") > bucket_size)
        )
        masks = set(oversized.agg(F.collect_set("fixed")).first()[0])
        if not masks:
            levels.append(entries)
            break
        levels.append(
            entries.join(broadcast_if_small(oversized), _BUCKET_KEYS, "left_anti")
        )
        members = entries.join(broadcast_if_small(oversized), _BUCKET_KEYS, "left_semi")
        pending = materialize(members.select("fingerprint", "fixed").distinct())
    grouped = union_batches(*levels).repartition(*_BUCKET_KEYS).groupBy(_BUCKET_KEYS)
    buckets = grouped.agg(F.collect_set("fingerprint").alias("members"))
    return buckets.filter(F.size("members") > 1).select("members")


def _refine_masks(mask: int, radius: int) -> list[int]:
    """Extend ``mask`` with each pair of ``radius + 2`` bands of its free bits, as signed longs."""
    free_bits = [bit for bit in range(64) if not mask >> bit & 1]
    bands = [
        sum(1 << bit for bit in free_bits[band :: radius + 2])
        for band in range(radius + 2)
    ]
    return [((mask | a | b) + 2**63) % 2**64 - 2**63 for a, b in combinations(bands, 2)]


def _build_spanning_edges(buckets: DataFrame, radius: int) -> DataFrame:
    """Return spanning forest edges (a, b) for the matching pairs, at most one per bucket member."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten().to_numpy()
            offsets = batch["members"].offsets.to_numpy().astype(np.int64)
            parents = np.arange(len(members))
            for left, right in find_hamming_pairs(
                members.view(np.uint64), offsets - offsets[0], radius
            ):
                _union_sets(parents, left, right)
            children = np.flatnonzero(parents != np.arange(len(members)))
            yield pa.record_batch(
                {"a": members[children], "b": members[_find_roots(parents, children)]}
            )

    return buckets.mapInArrow(find_edges, "a long, b long")


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        is_disjoint = left != right
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
