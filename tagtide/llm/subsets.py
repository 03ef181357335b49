"""Semi and anti joins against a lookup table that avoid shuffling the whole corpus.

A small lookup table is broadcast. For a larger one, a size-bounded Bloom filter is broadcast
instead, and only the rows that pass it are shuffled for the join. A saturated filter produces more
false positives, but the result is still exact.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.execution import fits_broadcast
from tagtide.llm.tables import null_safe_lookup_join

# Maximum number of 64-bit words in a Bloom filter. Caps the broadcast size for any lookup table.
MAX_FILTER_WORDS = 1 << 20


class BloomFilter:
    """Bloom filter over the 64-bit hashes of ``keys_df``. Each hash sets three bits in one word."""

    def __init__(self, keys_df: DataFrame, key_hash: Column):
        num_words = min(keys_df.count() // 2 + 1, MAX_FILTER_WORDS)
        positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        )
        word_index = F.pmod(F.shiftright(key_hash, 18), num_words)
        mask = reduce(Column.bitwiseOR, bits)
        self._words = keys_df.groupBy(word_index.alias("word_no")).agg(
            F.bit_or(mask).alias("bits")
        )
        self._is_set = (word_index == F.col("word_no")) & (
            F.col("bits").bitwiseAND(mask) == mask
        )

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the filter, including false positives."""
        return rows.join(F.broadcast(self._words), self._is_set, "left_semi")

    def stopped(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter."""
        return rows.join(F.broadcast(self._words), self._is_set, "left_anti")


def listed_rows(rows: DataFrame, stored: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` occur in ``stored``, using a null-safe semi join."""
    if not fits_broadcast(stored):
        rows = BloomFilter(stored, _hash_keys(keys)).passed(rows)
    return null_safe_lookup_join(rows, stored, *keys, how="left_semi")


def unlisted_rows(rows: DataFrame, stored: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` do not occur in ``stored``, using a null-safe anti join.

    Scans ``rows`` twice if ``stored`` is too large to broadcast.
    """
    if fits_broadcast(stored):
        return null_safe_lookup_join(rows, stored, *keys, how="left_anti")
    bloom_filter = BloomFilter(stored, _hash_keys(keys))
    false_positives = null_safe_lookup_join(
        bloom_filter.passed(rows), stored, *keys, how="left_anti"
    )
    return bloom_filter.stopped(rows).unionByName(false_positives)


def _hash_keys(keys: tuple[str, ...]) -> Column:
    """Hash the keys as strings, so equal integers of different widths get the same hash."""
    return F.xxhash64(*(F.col(key).cast("string") for key in keys))
