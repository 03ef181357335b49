"""Detect benchmark contamination by MinHash containment search (Broder, 1997; Zhu et al., 2016).

The containment of an item in a document is the fraction of the item's word shingles that appear in
the document. Their Jaccard similarity approaches zero as the document grows, so fixed-length
signatures miss short items in long texts. This module adapts the sketch length to the input size:

* Items are partitioned by shingle count, in powers of two. A partition's maximum item size sets
  how many of the smallest hashes each item keeps: more than a match can be missing. Shingles shared
  by several items are ranked last, so a common phrase does not pair each of those items with every
  document that contains it.
* A document's sketch holds all its hashes up to the maximum hash kept in any partition whose items
  the document is large enough to contain, so the sketch grows with the document.

A pair is a candidate if its sketches share the minimum number of hashes required for a match. There
are no false negatives, and each candidate is verified against the actual shingles. A Bloom filter
precedes each join, so little of the corpus is shuffled even if the benchmark cannot be broadcast.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.llm.subsets import BloomFilter, listed_rows
from tagtide.llm.tables import (
    DOCUMENT_KEYS,
    select_with_document_keys,
    null_safe_lookup_join,
)
from tagtide.llm.words import normalized_words, ngram_fields, word_ngrams

# Minimum number of hashes that any match shares with the sketch of a partition's largest item.
EXTRA_SKETCH_HASHES = 3

_PAIR_KEYS = (*DOCUMENT_KEYS, "item_no")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.8,
) -> DataFrame:
    """Find the ``benchmark`` items (item_id, text) contained in ``documents`` (doc_id, text).

    Returns doc_id, text_hash, item_id, n_shingles (of the item), n_shared and containment for each
    pair with containment of at least ``min_containment``. Case and punctuation are ignored, and
    texts are not truncated. Null texts and texts shorter than one shingle never match. Duplicate
    rows on either side produce a single pair, and null ids are preserved. The result is empty if
    either input is empty. Extra columns are ignored, regardless of their names.
    """
    if not 0 < min_containment <= 1 or shingle_words < 1:
        raise ValueError(
            "The containment must lie in (0, 1], and a shingle needs a word."
        )
    item_shingles = materialize(
        _build_item_shingles(benchmark, shingle_words, min_containment)
    )
    candidates = materialize(_candidates(documents, item_shingles, shingle_words))
    candidate_docs = listed_rows(
        select_with_document_keys(documents, "text"), candidates, *DOCUMENT_KEYS
    )
    tokenized = candidate_docs.select(
        *DOCUMENT_KEYS, normalized_words(F.col("text")).alias("words")
    )
    prefiltered = BloomFilter(item_shingles, F.col("hash")).passed(
        _explode_shingles(tokenized, shingle_words)
    )
    matched_shingles = prefiltered.join(
        broadcast_if_small(item_shingles), ["hash", "shingle"]
    )
    overlap_counts = (
        null_safe_lookup_join(
            matched_shingles, candidates, *_PAIR_KEYS, how="left_semi"
        )
        .groupBy(*_PAIR_KEYS, "item_id", "n_shingles", "needed")
        .agg(F.count_distinct("rank").alias("n_shared"))
    )
    containment = (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    return overlap_counts.filter(F.col("n_shared") >= F.col("needed")).select(
        *DOCUMENT_KEYS, "item_id", "n_shingles", "n_shared", containment
    )


def _build_item_shingles(
    benchmark: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Return one row per item and distinct shingle, with its ``rank`` by rarity and hash.

    Each row also has the item's partition, its sketch length, and the number of shared shingles
    required for a match: ``needed`` overall and ``needed_hashes`` within the sketch.
    """

    def min_overlap(size: Column) -> Column:
        return F.greatest(F.ceil(size * min_containment - 1e-9), F.lit(1))

    items = benchmark.select(
        "item_id", normalized_words(F.col("text")).alias("words")
    ).distinct()
    numbered_items = materialize(
        items.withColumn("item_no", F.monotonically_increasing_id())
    )
    distinct_shingles = _explode_shingles(numbered_items, shingle_words).distinct()
    frequencies = distinct_shingles.groupBy("hash").agg(F.count("*").alias("n_items"))
    item_window = Window.partitionBy("item_no")
    size = F.col("n_shingles")
    max_size = F.pow(2, "partition").cast("long")
    return (
        distinct_shingles.join(frequencies, "hash")
        .withColumn(
            "rank",
            F.row_number().over(item_window.orderBy("n_items", "hash", "shingle")),
        )
        .withColumn("n_shingles", F.count("*").over(item_window))
        .withColumn("needed", min_overlap(size))
        .withColumn("partition", F.length(F.bin(size - 1)))
        .withColumn(
            "sketch_length",
            F.least(size, max_size - min_overlap(max_size) + EXTRA_SKETCH_HASHES),
        )
        .withColumn("needed_hashes", F.col("sketch_length") - (size - F.col("needed")))
    )


def _candidates(
    documents: DataFrame, item_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the (document, item) pairs whose sketches share enough hashes for a possible match."""
    sketches = item_shingles.filter(F.col("rank") <= F.col("sketch_length"))
    # There is one partition per power of two, so this collects at most a few dozen rows.
    partition_stats = (
        sketches.groupBy("partition").agg(F.min("needed"), F.max("hash")).collect()
    )
    n_shingles = F.size("words") - (shingle_words - 1)
    hash_limits = (
        F.when(n_shingles >= min_overlap, max_hash)
        for _, min_overlap, max_hash in partition_stats
    )
    # Keep the limit non-nullable, or Spark infers a filter that tokenizes each text again.
    min_long = F.lit(-(2**63))
    hash_limit = F.coalesce(F.array_max(F.array(min_long, *hash_limits)), min_long)
    tokenized = select_with_document_keys(
        documents, normalized_words(F.col("text")).alias("words")
    )
    doc_shingles = _explode_shingles(
        tokenized.withColumn("ceiling", hash_limit), shingle_words
    )
    sketch_index = materialize(
        sketches.select("hash", "item_no", "rank", "needed_hashes")
    )
    return (
        BloomFilter(sketch_index, F.col("hash"))
        .passed(doc_shingles.filter(F.col("hash") <= F.col("ceiling")))
        .join(broadcast_if_small(sketch_index), "hash")
        .groupBy(*_PAIR_KEYS, "needed_hashes")
        .agg(F.count_distinct("rank").alias("shared_hashes"))
        .filter(F.col("shared_hashes") >= F.col("needed_hashes"))
        .select(*_PAIR_KEYS)
    )


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``words`` into one row per ``shingle``, with its ``hash``."""
    other_cols = [name for name in df.columns if name != "words"]
    fields = ngram_fields(shingle_words)
    return df.select(
        *other_cols, F.inline(word_ngrams(F.col("words"), shingle_words))
    ).select(
        *other_cols,
        F.xxhash64(*fields).alias("hash"),
        F.concat_ws(" ", *fields).alias("shingle")
    )
