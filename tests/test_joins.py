import pytest
from pyspark.sql import functions as F

from tagtide.execution import materialize
from tagtide.operators.components import connected_components
from tagtide.operators.joins import salted_join
from tests.compare import rows


@pytest.fixture(scope="module")
def sides(spark):
    """Return skewed rows (a third with key 0, some null) and a lookup table of keys below 2500."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id END AS key"
    lookup_df = spark.range(2500).selectExpr("id AS key", "-id AS value")
    return materialize(spark.range(3000).selectExpr("id", key_expr)), materialize(
        lookup_df
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(sides, nothing_is_small, how):
    skewed_df, lookup_df = sides
    assert rows(salted_join(skewed_df, lookup_df, "key", how=how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert salted_join(skewed_df.limit(0), lookup_df, "key", how=how).isEmpty()


def test_hot_key_is_spread_across_partitions_without_aqe(
    sides, nothing_is_small, settings
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    partition_counts = (
        salted_join(*sides, "key").groupBy(F.spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 400


def test_connected_components_handles_star_and_chain_with_salting(
    spark, nothing_is_small
):
    star_df = spark.range(100, 400).selectExpr("id AS a", "250L AS b")
    chain_df = spark.range(3).selectExpr("id AS a", "id + 1 AS b")
    assert rows(connected_components(star_df.union(chain_df))) == [
        *((node, 0) for node in (1, 2, 3)),
        *((node, 100) for node in range(101, 400)),
    ]
