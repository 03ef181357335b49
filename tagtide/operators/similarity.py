"""Exact similarity search, duplicate clustering and nearest neighbours for sparse unit vectors.

Input columns are ``scope``, ``doc_id``, ``terms`` and ``weights``. Vectors are compared only within
a scope. Identical vectors are deduplicated before the search and expanded after it, so duplicates
cost no more than the rows they add to the result.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.operators.components import connected_components
from tagtide.operators.joins import salted_join, tiled_join
from tagtide.operators.neighbours import find_nearest_pairs
from tagtide.operators.pair_search import find_similar_pairs
from tagtide.operators.ranking import top_per_group


@dataclass(frozen=True)
class Copies:
    """Groups of identical non-zero vectors in a scope, with the minimum ``doc_id`` as ``id``."""

    groups: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, vectors: DataFrame) -> "Copies":
        dedup_keys = ["scope", "terms", "weights"]
        non_empty = vectors.filter(F.size("terms") > 0)
        groups = materialize(
            non_empty.groupBy(*dedup_keys).agg(
                F.min("doc_id").alias("id"), F.count("*").alias("copies")
            )
        )
        # Most vectors are unique and need no match in this join.
        duplicate_groups = groups.filter(F.col("copies") > 1)
        members = salted_join(
            non_empty, duplicate_groups, *dedup_keys, how="left"
        ).select("scope", "doc_id", F.coalesce("id", "doc_id").alias("id"))
        return cls(groups, materialize(members))

    def inner_pairs(self) -> DataFrame:
        """Return a zero-distance self-pair for each group with more than one member."""
        duplicate_groups = self.groups.filter(F.col("copies") > 1)
        return duplicate_groups.select("id", "id", F.lit(0.0)).toDF(
            "a", "b", "distance"
        )


def find_similar_documents(vectors: DataFrame, max_distance: float) -> DataFrame:
    """Return all pairs ``doc_a < doc_b`` within ``max_distance``, with ``scope`` and ``distance``."""
    deduped = Copies.of(vectors)
    pairs = find_similar_pairs(deduped.groups, max_distance).unionByName(
        deduped.inner_pairs()
    )
    left_expanded = tiled_join(
        materialize(pairs), deduped.members.toDF("scope", "one", "a"), "a"
    )
    expanded = tiled_join(
        materialize(left_expanded),
        deduped.members.drop("scope").toDF("other", "b"),
        "b",
    )
    return expanded.filter(
        (F.col("a") != F.col("b")) | (F.col("one") < F.col("other"))
    ).select(
        F.least("one", "other").alias("doc_a"),
        F.greatest("one", "other").alias("doc_b"),
        "scope",
        "distance",
    )


def cluster_documents(vectors: DataFrame, max_distance: float) -> DataFrame:
    """Assign ``group_id`` and ``group_size`` from the connected components of similar documents."""
    deduped = Copies.of(vectors)
    components = connected_components(
        find_similar_pairs(deduped.groups, max_distance, leaders=1)
    )
    clustered = materialize(
        salted_join(
            deduped.members, components.toDF("id", "component"), "id", how="left"
        ).select("doc_id", "scope", F.coalesce("component", "id").alias("group_id"))
    )
    sizes = clustered.groupBy("group_id").agg(F.count("*").alias("group_size"))
    sizes = materialize(sizes.filter(F.col("group_size") > 1))
    empty_docs = vectors.filter(F.size("terms") == 0).withColumn(
        "group_id", F.col("doc_id")
    )
    return (
        salted_join(clustered, sizes, "group_id", how="left")
        .unionByName(empty_docs.select(*clustered.columns), allowMissingColumns=True)
        .select(
            *clustered.columns, F.coalesce("group_size", F.lit(1)).alias("group_size")
        )
    )


def find_nearest_documents(
    vectors: DataFrame, max_distance: float, k: int
) -> DataFrame:
    """Return each document's ``k`` nearest neighbours within ``max_distance``.

    Neighbours are computed once per duplicate group and ranked by distance, then ``related_id``.
    Each group keeps ``k + 1`` candidates, because a document is excluded from its own results.
    """
    deduped = Copies.of(vectors)
    neighbours = find_nearest_pairs(deduped.groups, max_distance, k).unionByName(
        deduped.inner_pairs()
    )
    rounded_pairs = neighbours.withColumn("grade", F.round("distance", 9))
    first_members = top_per_group(deduped.members, ["id"], ["doc_id"], k + 1).select(
        "id", "doc_id"
    )
    candidate = F.struct("grade", "related_id", "distance")
    candidates = materialize(
        top_per_group(rounded_pairs, ["a"], ["grade", "b"], k + 1)
        .join(materialize(first_members.toDF("b", "related_id")), "b")
        .groupBy(F.col("a").alias("id"))
        .agg(F.slice(F.sort_array(F.collect_list(candidate)), 1, k + 1).alias("offers"))
    )
    excluding_self = F.filter(
        "offers", lambda candidate: candidate["related_id"] != F.col("doc_id")
    )
    return (
        salted_join(deduped.members, candidates, "id")
        .select(
            "doc_id",
            F.posexplode(F.slice(excluding_self, 1, k)).alias("place", "offer"),
        )
        .select(
            "doc_id",
            "offer.related_id",
            (F.col("place") + 1).alias("rank"),
            "offer.distance",
        )
    )
