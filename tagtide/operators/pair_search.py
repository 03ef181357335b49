"""All-pairs similarity search on sparse unit vectors, using prefix filtering to avoid a cross join.

Input columns are ``scope``, ``id``, ``terms`` and ``weights``; rarer terms have higher indexes.

With terms ordered rarest first, two similar vectors must both have enough weight from their first
shared term onward to reach the threshold (Bayardo, Ma and Srikant, 2007), so each vector is indexed
only under the few terms that qualify. Small buckets are compared pairwise. Oversized buckets are
split recursively on the next shared term, using the same bound, until all buckets are small. Pairs
that share no further term go to a terminal ("closing") bucket, which contains only the vectors
that have enough weight on the bucket's terms alone.

An entry is one vector in one ``bucket``. ``passed`` counts its terms up to the bucket's last term,
``held`` is its squared norm on the bucket's terms, and ``skipped`` lists the terms passed over. A
pair belongs to the one bucket in which its skipped terms are disjoint, so it is scored at most
once, and the full vectors are joined only for scoring. ``direction`` hashes the entry's relative
weights on the bucket's terms, and ``tails`` holds the squared norm of each suffix.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.execution import broadcast_if_small, materialize
from tagtide.functions.numbers import EPSILON, snap_to_zero
from tagtide.functions.vectors import squared_norm, total
from tagtide.operators.batches import union_batches
from tagtide.operators.joins import bounded_join, tiled_join
from tagtide.operators.ranking import top_per_group

# Maximum number of vectors in a bucket before it is split.
CROWD = 256


def min_cosine_similarity(max_distance: float) -> float:
    """Convert ``max_distance`` to a cosine similarity threshold, allowing for rounding error."""
    if not 0 <= max_distance < 1:
        raise ValueError(
            f"max_distance must be at least 0 and below 1, not {max_distance}."
        )
    return 1 - max_distance - EPSILON / 2


def find_similar_pairs(
    vectors: DataFrame,
    max_distance: float,
    leaders: int | None = None,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return id pairs ``a < b`` of distinct vectors within ``max_distance``, with ``distance``.

    Among vectors with the same direction in a terminal bucket, the one with more weight on the
    bucket's terms is closer to every other vector. If ``leaders`` is set, only that many of the
    top vectors by weight are paired with the rest. This preserves each vector's ``leaders - 1``
    nearest neighbours, and even one leader preserves the connected components. A
    ``max_bucket_size`` below ``CROWD`` splits buckets sooner, which takes more iterations but
    joins fewer rows.
    """
    threshold = min_cosine_similarity(max_distance)
    x, y = (
        broadcast_if_small(vectors.select("id", "scope", "terms", "weights")).toDF(
            key, f"{side}_scope", f"{side}_terms", f"{side}_weights"
        )
        for key, side in ("ax", "by")
    )
    return (
        find_candidate_pairs(vectors, max_distance, leaders, max_bucket_size)
        .join(x, "a")
        .join(y, "b")
        # A generator expression keeps the optimizer from recomputing the cosine for the filter.
        .withColumn("cosine", F.explode(F.array(_cosine_similarity())))
        .filter(F.col("cosine") >= threshold)
        .select("a", "b", snap_to_zero(1 - F.col("cosine")).alias("distance"))
    )


def find_candidate_pairs(
    vectors: DataFrame,
    max_distance: float,
    leaders: int | None = None,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return the unique id pairs ``a < b`` for ``find_similar_pairs`` to score."""
    threshold = min_cosine_similarity(max_distance)
    small, large = _build_bucket_index(
        vectors, threshold**2, leaders, min(max_bucket_size or CROWD, CROWD)
    )
    # In a similar pair, at least one vector's squared norm on shared terms reaches the threshold.
    small = small.withColumn(
        "seeks", F.col("held") + F.col("tails")[F.col("passed")] >= threshold
    )
    candidate_batches = [
        join(
            _prepare_join_side(entries.filter("seeks"), "x"),
            _prepare_join_side(entries, "y", "seeks"),
            "bucket",
        )
        for join, entries in ((bounded_join, small), (tiled_join, large))
        if entries is not None
    ]
    return (
        union_batches(*candidate_batches)
        .filter("x_id < y_id OR NOT y_seeks")
        .filter(
            _can_reach_threshold(threshold)
            & ~F.arrays_overlap("x_skipped", "y_skipped")
        )
        .select(
            F.least("x_id", "y_id").alias("a"), F.greatest("x_id", "y_id").alias("b")
        )
    )


def _build_bucket_index(
    vectors: DataFrame, min_sq_norm: float, leaders: int | None, max_bucket_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return small-bucket and large-bucket entries; ``seeks`` flags the probes in the latter."""
    root_entries = _build_root_entries(vectors)
    small = []
    large = []
    split_batches = []
    entries = materialize(_by_next_term(root_entries, min_sq_norm))
    while not (
        oversized := materialize(_find_oversized_buckets(entries, max_bucket_size))
    ).isEmpty():
        if (
            not split_batches
            and not (
                full_scan_ids := _find_full_scan_vectors(
                    vectors, entries, oversized, max_bucket_size
                )
            ).isEmpty()
        ):
            entries = entries.join(broadcast_if_small(full_scan_ids), "id", "left_anti")
            scope_entries = root_entries.join(
                broadcast_if_small(full_scan_ids), "scope", "left_semi"
            )
            large.append(
                scope_entries.join(full_scan_ids, ["scope", "id"], "left").fillna(
                    False, "seeks"
                )
            )
        small.append(entries.join(broadcast_if_small(oversized), "bucket", "left_anti"))
        retained, to_split = _split_oversized_buckets(
            entries, oversized, max_bucket_size, is_first=not split_batches
        )
        large.append(retained)
        split_batches.append(to_split)
        entries = materialize(_by_next_term(to_split, min_sq_norm))
    if not split_batches:
        return entries, None
    terminal_entries = _closing(union_batches(*split_batches), min_sq_norm, leaders)
    return union_batches(*small, entries), materialize(
        union_batches(*large, terminal_entries)
    )


def _find_full_scan_vectors(
    vectors: DataFrame, entries: DataFrame, oversized: DataFrame, max_bucket_size: int
) -> DataFrame:
    """Find vectors whose oversized buckets would cost more than one full scan of their scope.

    These are long vectors of common terms, for which no bucket is selective. Buckets in which
    nearly all entries skipped the same term add no cost, so near-duplicates are excluded.
    """
    cost = F.least("crowd", _remaining_subset_count())
    scope_sizes = materialize(vectors.groupBy("scope").agg(F.count("*").alias("size")))
    return materialize(
        entries.join(
            broadcast_if_small(oversized.filter(F.col("outsiders") > max_bucket_size)),
            "bucket",
        )
        .groupBy("scope", "id")
        .agg(F.sum(cost).alias("work"))
        .join(broadcast_if_small(scope_sizes), "scope")
        .filter(F.col("work") > F.col("size"))
        .select("scope", "id", F.lit(True).alias("seeks"))
    )


def _build_root_entries(vectors: DataFrame) -> DataFrame:
    positions = F.sequence(F.lit(1), F.size("weights") + 1)
    suffix_sq_norms = F.transform(
        positions, lambda pos: squared_norm(F.slice("weights", pos, F.size("weights")))
    )
    return vectors.select(
        "id",
        "scope",
        F.reverse("terms").alias("terms"),
        F.reverse("weights").alias("weights"),
        F.xxhash64("scope").alias("bucket"),
        F.xxhash64("scope").alias("direction"),
        F.lit(0).alias("passed"),
        F.lit(0.0).alias("held"),
        F.array().cast("array<long>").alias("skipped"),
    ).withColumn("tails", suffix_sq_norms)


def _remaining_subset_count() -> Column:
    return F.pow(2, F.size("terms") - F.col("passed"))


def _find_oversized_buckets(entries: DataFrame, max_bucket_size: int) -> DataFrame:
    """Return each oversized bucket with its most common last skipped term.

    ``outsiders`` counts the entries that do not have it as their last skipped term.
    """
    skip_count = F.when(F.col("last").isNotNull(), F.col("crowd")).otherwise(0)
    return (
        entries.groupBy("bucket", _last_skipped_term().alias("last"))
        .agg(
            F.count("*").alias("crowd"),
            F.max(_remaining_subset_count()).alias("most_subsets"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("crowd").alias("crowd"),
            F.max("most_subsets").alias("most_subsets"),
            F.max_by("last", skip_count).alias("mostly_skipped"),
            (F.sum("crowd") - F.max(skip_count)).alias("outsiders"),
        )
        .filter(F.col("crowd") > max_bucket_size)
    )


def _last_skipped_term() -> Column:
    return F.try_element_at("skipped", F.lit(-1))


def _split_oversized_buckets(
    entries: DataFrame, oversized: DataFrame, max_bucket_size: int, is_first: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of oversized buckets to compare in place, and those to split further.

    Two entries that skipped the same term are paired in that term's bucket. If nearly all entries
    did, as with near-duplicates, the bucket need not be split: the few other entries probe it.
    Otherwise an entry moves to the next level, unless indexing it under every subset of its
    remaining terms would cost more than comparing it with the whole bucket. The first split
    includes those long entries too, because a second term shrinks most buckets.
    """
    max_subsets = math.inf if is_first else F.col("crowd")
    skip_split = F.col("outsiders") <= max_bucket_size
    is_outlier = ~_last_skipped_term().eqNullSafe(F.col("mostly_skipped"))
    is_probe = F.when(skip_split, is_outlier).otherwise(
        _remaining_subset_count() > max_subsets
    )
    has_probes = F.when(skip_split, F.col("outsiders") > 0).otherwise(
        F.col("most_subsets") > max_subsets
    )
    oversized_entries = entries.join(broadcast_if_small(oversized), "bucket")
    return (
        oversized_entries.filter(has_probes).select(
            *entries.columns, is_probe.alias("seeks")
        ),
        oversized_entries.filter(~skip_split & ~is_probe).select(*entries.columns),
    )


def _by_next_term(entries: DataFrame, min_sq_norm: float) -> DataFrame:
    """Index each entry under every remaining term that could be the next it shares with a match."""
    offset = F.col("passed")
    matched_sq_norm = F.col("held")
    suffix_sq_norms = F.slice("tails", offset + 1, F.size("terms") - offset)
    position = offset + F.col("step")
    sq_weight = F.col("weights")[position] ** 2
    return (
        entries.select("*", F.posexplode(suffix_sq_norms).alias("step", "tail"))
        .filter(matched_sq_norm + F.col("tail") >= min_sq_norm)
        .withColumns(
            {
                "bucket": F.xxhash64("bucket", F.col("terms")[position]),
                "direction": F.xxhash64(
                    "direction",
                    F.rint(sq_weight / (matched_sq_norm + sq_weight) / EPSILON),
                ),
                "passed": position + 1,
                "held": matched_sq_norm + sq_weight,
                "skipped": F.concat(
                    "skipped", F.slice("terms", offset + 1, F.col("step"))
                ),
            }
        )
        .drop("step", "tail")
    )


def _closing(entries: DataFrame, min_sq_norm: float, leaders: int | None) -> DataFrame:
    terminal_entries = entries.filter(F.col("held") >= min_sq_norm).withColumns(
        {
            "bucket": F.xxhash64("bucket", F.lit("closing")),
            "skipped": F.concat(
                "skipped", F.slice("terms", F.col("passed") + 1, F.size("terms"))
            ),
            "passed": F.size("terms"),
        }
    )
    if leaders is None:
        return terminal_entries.withColumn("seeks", F.lit(True))
    weight_order = [F.round("held", 12).desc(), "id"]
    top_entries = top_per_group(
        terminal_entries, ["bucket", "direction"], weight_order, leaders
    )
    probe_flags = materialize(
        top_entries.select("bucket", "id", F.lit(True).alias("seeks"))
    )
    return terminal_entries.join(probe_flags, ["bucket", "id"], "left").fillna(
        False, "seeks"
    )


def _prepare_join_side(entries: DataFrame, prefix: str, *more: str) -> DataFrame:
    offset = F.col("passed")
    derived_cols = {
        "rest": F.col("tails")[offset],
        "ahead": F.slice("terms", offset + 1, F.size("terms")),
        "peak": F.array_max(F.slice("weights", offset + 1, F.size("terms"))),
    }
    col_names = ["id", "skipped", "held", *derived_cols, *more]
    return entries.withColumns(derived_cols).select(
        "bucket", *(F.col(name).alias(f"{prefix}_{name}") for name in col_names)
    )


def _can_reach_threshold(threshold: float) -> Column:
    """Check whether the remaining terms can bring a pair to the threshold, cheapest test first."""
    deficit = threshold - F.sqrt(F.col("x_held") * F.col("y_held"))
    overlap_size = F.size(F.array_intersect("x_ahead", "y_ahead"))
    return (deficit <= 0) | (
        (F.sqrt(F.col("x_rest") * F.col("y_rest")) >= deficit)
        & F.arrays_overlap("x_ahead", "y_ahead")
        & (overlap_size * F.col("x_peak") * F.col("y_peak") >= deficit)
    )


def _cosine_similarity() -> Column:
    """Compute the cosine from the full vectors, so that bucket hash collisions are harmless."""

    def multiply_weights(term: Column, weight: Column) -> Column:
        position = F.array_position("y_terms", term).cast("int") - 1
        return weight * F.coalesce(F.get("y_weights", position), F.lit(0.0))

    cosine = total(F.zip_with("x_terms", "x_weights", multiply_weights))
    return F.when(F.col("x_scope") == F.col("y_scope"), cosine)
