"""Exact k-nearest-neighbour search on sparse unit vectors, without materializing candidate pairs.

The input schema and pruning bounds are the same as in ``pair_search``. With a large distance
threshold a vector has far more candidates than neighbours, so only the first-level prefix index is
shuffled. Each task splits and scores its buckets locally and emits only the top k for each entry.

An entry stores only the bucket's term and the more frequent ones. This overestimates the distance
of a pair that also shares a rarer term, but that pair is also scored in the rarer term's bucket,
so its minimum distance is exact.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.functions.numbers import EPSILON, snap_to_zero
from tagtide.functions.vectors import squared_norm
from tagtide.operators.pair_search import min_cosine_similarity
from tagtide.operators.ranking import top_per_group

# Larger buckets are split into chunks of this many entries, and each pair of chunks is searched.
PART = 100_000
# Target number of entries per group of small buckets, and of groups per task.
GROUP, GROUPS_PER_TASK = 40_000, 8

_PAIR_BATCH_SIZE = 100_000
# Slack on the pruning bounds, so that floating-point error never drops a valid pair.
_TOLERANCE = 1e-7


def find_nearest_pairs(
    vectors: DataFrame, max_distance: float, count: int
) -> DataFrame:
    """Return the ``count`` nearest neighbours ``b`` within ``max_distance`` of each id ``a``.

    Neighbours are ranked by ``distance``, rounded to 9 decimals, with ties broken by id.
    """
    threshold = min_cosine_similarity(max_distance)

    def search_group(entries: pa.Table) -> pa.Table:
        return _BucketGroup(entries.sort_by("id"), threshold, count).nearest()

    groups = _partition_into_tiles(
        _build_prefix_index(vectors, threshold**2)
    ).groupBy("group")
    pairs = (
        groups.applyInArrow(search_group, "a bigint, b bigint, distance double")
        .repartition("a")
        .groupBy("a", "b")
        .agg(snap_to_zero(F.min("distance")).alias("distance"))
    )
    return top_per_group(pairs, ["a"], [F.round("distance", 9), "b"], count).drop(
        "rank"
    )


def _build_prefix_index(vectors: DataFrame, min_sq_norm: float) -> DataFrame:
    """Index each vector under every ``term`` that could be the rarest it shares with a match."""
    position = F.col("place")
    return (
        vectors.select("*", F.posexplode("terms").alias("place", "term"))
        .select(
            "id",
            "scope",
            "term",
            F.coalesce(F.get("terms", position + 1), F.lit(-1)).alias("skipped"),
            *(
                F.slice(name, 1, position + 1).alias(name)
                for name in ("terms", "weights")
            ),
        )
        .where(squared_norm(F.col("weights")) >= min_sq_norm)
    )


def _partition_into_tiles(entries: DataFrame) -> DataFrame:
    """Partition entries by ``group``, with one ``tile`` per pair of chunks of a large bucket."""
    bucket_keys = ["scope", "term"]
    num_chunks = F.col("parts")
    other_chunk = F.col("other")
    sizes = (
        entries.groupBy(*bucket_keys)
        .count()
        .withColumn("parts", F.ceil(F.col("count") / PART))
    )
    sizes = materialize(sizes)
    num_rows = (
        sizes.agg(F.sum(F.col("count") * F.greatest(num_chunks - 1, F.lit(1)))).first()[
            0
        ]
        or 0
    )
    large_buckets = materialize(sizes.where(num_chunks > 1).drop("count"))
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, ceil(num_rows / GROUP / GROUPS_PER_TASK))
    num_groups = num_tasks * max(ceil(num_rows / GROUP / num_tasks), 1)
    chunk = F.pmod(F.xxhash64("id"), num_chunks)
    return (
        entries.join(broadcast_if_small(large_buckets), bucket_keys, "left")
        .fillna(1, ["parts"])
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .where((other_chunk != chunk) | (num_chunks == 1))
        .withColumn(
            "tile",
            F.least(chunk, other_chunk) * num_chunks + F.greatest(chunk, other_chunk),
        )
        .withColumn(
            "group",
            F.pmod(F.xxhash64(*bucket_keys) % num_groups + F.col("tile"), num_groups),
        )
        .select(*entries.columns, "tile", F.col("group").cast("int"))
        .repartitionById(num_tasks, "group")
    )


class _BucketGroup:
    """In-memory search over a group of buckets, with vectors in flat arrays, rarest term last."""

    def __init__(self, table: pa.Table, threshold: float, count: int):
        self.table = table
        self.threshold = threshold
        self.count = count
        self.floor = max(threshold**2 - _TOLERANCE, 0.0)
        terms, weights = (table[name].combine_chunks() for name in ("terms", "weights"))
        self.terms = terms.flatten().to_numpy()
        self.weights = weights.flatten().to_numpy()
        self.lengths = terms.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.rows = np.repeat(np.arange(len(table)), self.lengths)
        self.stride = self.terms.max() + 1
        self.keys = self.rows * self.stride + self.terms
        # For each offset, the squared norm and a bitmask of the preceding terms in its vector.
        self.rest, self.marks = np.zeros(len(self.rows)), np.zeros(
            len(self.rows), np.int64
        )
        offsets = self.starts
        for position in range(1, self.lengths.max()):
            offsets = offsets[self.lengths[self.rows[offsets]] > position] + 1
            self.rest[offsets] = self.rest[offsets - 1] + self.weights[offsets - 1] ** 2
            self.marks[offsets] = (
                self.marks[offsets - 1] | np.int64(1) << self.terms[offsets - 1] % 63
            )

    def nearest(self) -> pa.Table:
        matches, num_buffered = [], 0
        for x, y in self._candidates():
            cosines = self._cosines(x, y)
            x, y, cosines = (
                column[cosines >= self.threshold] for column in (x, y, cosines)
            )
            matches += [(x, y, 1 - cosines), (y, x, 1 - cosines)]
            if (num_buffered := num_buffered + len(x)) > max(
                len(self.table), _PAIR_BATCH_SIZE
            ):
                matches, num_buffered = [self._best(matches)], 0
        x, y, distances = self._best(matches)
        ids = self.table["id"].cast(pa.int64()).to_numpy()
        return pa.table({"a": ids[x], "b": ids[y], "distance": distances})

    def _candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate row pairs, splitting a bucket when that is cheaper than comparing."""
        entries = self.table.select(["scope", "term", "tile", "skipped"]).to_pandas()
        bucket = entries.groupby(["scope", "term", "tile"], dropna=False).ngroup()
        offsets = self.starts + self.lengths - 1
        sq_norms = self.weights[offsets] ** 2
        entries = entries[["skipped"]].assign(
            bucket=bucket, cell=offsets, held=sq_norms, direction=0
        )
        while len(entries):
            entries, starts, ends = self._lined_up(
                entries, entries.held + self.rest[entries.cell]
            )
            bucket = entries.bucket.to_numpy()
            bucket_sizes = np.bincount(bucket)[bucket]
            # Entries that skipped the same term pair in its bucket. If most did, only the rest probe.
            skip_counts = entries.groupby(
                ["bucket", "skipped"], sort=False
            ).cell.transform("size")
            in_majority = (
                (entries.skipped >= 0) & (2 * skip_counts > bucket_sizes)
            ).to_numpy()
            starts = np.where(
                np.bincount(bucket, in_majority)[bucket],
                starts,
                np.arange(len(starts)) + 1,
            )
            pair_counts = np.where(in_majority, 0, np.maximum(ends - starts, 0))
            split_costs = np.exp2(
                np.minimum(self._ahead(entries)[1] + 1, np.log2(bucket_sizes))
            )
            should_split = np.bincount(bucket, pair_counts - split_costs)[bucket] > 0
            yield from self._meet(
                entries, starts, np.where(should_split, 0, pair_counts)
            )
            yield from self._closing(
                entries[should_split & (entries.held >= self.floor)]
            )
            entries = self._by_next_term(entries[should_split])

    def _lined_up(self, entries: pd.DataFrame, bounds: pd.Series) -> tuple:
        """Sort entries by bucket and descending ``bounds``, and find each one's candidate range."""
        keys = (entries.bucket - bounds / 2).to_numpy()
        order = np.argsort(keys)
        keys, bucket, bounds = (
            keys[order],
            entries.bucket.to_numpy()[order],
            bounds.to_numpy()[order],
        )
        min_bounds = self.floor / np.maximum(bounds, EPSILON**2)
        starts, ends = (
            np.searchsorted(keys, bucket - gap)
            for gap in (0.75, min_bounds / 2 - _TOLERANCE)
        )
        return entries.take(order), starts, np.maximum(ends, starts)

    def _closing(
        self, entries: pd.DataFrame
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find pairs sharing no further term, probing with the top k by weight per direction."""
        entries, starts, ends = self._lined_up(entries, entries.held)
        order = np.lexsort((self.rows[entries.cell], -entries.held.round(12)))
        ranks = np.empty_like(order)
        ranks[order] = (
            entries.take(order).groupby(["bucket", "direction"], sort=False).cumcount()
        )
        return self._meet(
            entries, starts, np.where(ranks < self.count, ends - starts, 0)
        )

    def _by_next_term(self, entries: pd.DataFrame) -> pd.DataFrame:
        parent_idx, offsets = _expand_ranges(*self._ahead(entries))
        sq_norms = entries.held.to_numpy()[parent_idx] + self.weights[offsets] ** 2
        mask = sq_norms + self.rest[offsets] >= self.floor
        parents = entries.take(parent_idx[mask])
        offsets = offsets[mask]
        sq_norms = sq_norms[mask]
        quantized_ratios = np.rint(
            self.weights[offsets] ** 2 / sq_norms / EPSILON
        ).astype(np.int64)
        columns = {
            "skipped": np.where(
                offsets + 1 < parents.cell, self.terms[offsets + 1], parents.skipped
            ),
            "bucket": pd.factorize(parents.bucket * self.stride + self.terms[offsets])[
                0
            ],
            "direction": pd.factorize(parents.direction * 2**31 + quantized_ratios)[0],
        }
        return pd.DataFrame(columns | {"cell": offsets, "held": sq_norms})

    def _ahead(self, entries: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[self.rows[entries.cell]]
        return starts, entries.cell.to_numpy() - starts

    def _meet(
        self, entries: pd.DataFrame, starts: np.ndarray, pair_counts: np.ndarray
    ) -> Iterator:
        """Yield batches of pairs that have enough matched weight or may share a remaining term."""
        sq_norms = entries.held.to_numpy()
        offsets = entries.cell.to_numpy()
        bitmasks = self.marks[offsets]
        rows = self.rows[offsets]
        batch_boundaries = (
            np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIR_BATCH_SIZE)) + 1
        )
        for probes in np.split(np.arange(len(entries)), batch_boundaries):
            x, y = _expand_ranges(starts[probes], pair_counts[probes])
            x = probes[x]
            is_candidate = (x != y) & (
                (bitmasks[x] & bitmasks[y] != 0)
                | (sq_norms[x] * sq_norms[y] >= self.floor)
            )
            yield rows[x[is_candidate]], rows[y[is_candidate]]

    def _cosines(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        pair_idx, offsets = _expand_ranges(self.starts[y], self.lengths[y])
        lookup_keys = x[pair_idx] * self.stride + self.terms[offsets]
        match_idx = np.minimum(
            np.searchsorted(self.keys, lookup_keys), len(self.keys) - 1
        )
        products = (
            self.weights[offsets]
            * self.weights[match_idx]
            * (self.keys[match_idx] == lookup_keys)
        )
        return np.bincount(pair_idx, products, len(x)).astype(float)

    def _best(self, matches: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x, y, distances = map(np.concatenate, zip(*matches))
        order = np.unique(x * len(self.table) + y, return_index=True)[1]
        rounded_distances = np.where(distances < EPSILON, 0.0, distances.round(9))
        order = order[np.lexsort((rounded_distances[order], x[order]))]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(x[order], x[order]) < self.count
        ]
        return x[top_k], y[top_k], distances[top_k]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two arrays: each element's range index and its value."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )
